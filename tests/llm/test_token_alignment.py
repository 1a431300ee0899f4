from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrine.llm import token_alignment
from vitrine.llm.queries import tokenizer_file
from vitrine.llm.token_alignment import align_tokens, aligner

TEXTS = [
    None, "", " ", "the end", "the end", "The end.\nThe  end;\r\n\n the\tend \n", "it's x². m² 日本 語🎉é" * 9,
    "a▁b", "<|endoftext|></s> a", "x" * 3000, "a\x00b\x1cc\x85d　e", "();\r\n", "ﬁ Ａ ①", "the the the", " " * 9000 + "end"] + ["again"] * 4


@pytest.fixture(scope="module")
def own():
    return aligner(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def libraries():
    """Both libraries' encoders: ids with the number of bytes of each token."""
    a = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def encode(text):
        ids_b = b.encode(text)
        if not text or b"".join(map(piece, ids_b)) != f" {text}".encode():
            return [], []
        return ([(i, len(a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids],
                [(i, len(piece(i))) for i in ids_b])
    return encode


def groups(encoded):
    """Groups of ids, found by adding one token at a time to the side that is behind."""
    a, b = map(list, encoded)
    found, at_a, at_b = [], 0, 0
    while a or b:
        if at_a == at_b:
            found.append(([], []))
        if at_a <= at_b:
            i, size = a.pop(0)
            found[-1][0].append(i)
            at_a += size
        else:
            i, size = b.pop(0)
            found[-1][1].append(i)
            at_b += size
    return found


def text_of(found):
    said = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
    return sha256(said.encode()).hexdigest() if said else ""


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="abeht .,'\n\r\t;)　²é0", max_size=40))
def test_groups_equal_the_libraries(own, libraries, text):
    assert own.align(text)["groups_sha256"] == text_of(groups(libraries(text)))


@pytest.mark.parametrize("block", [1 << 21, 50])
def test_measures_equal_brute_force(spark, docs_of, libraries, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    found = [groups(libraries(text or "")) for text in TEXTS]
    links = [[(x, y) for a, b in own for x in a for y in b] for own in found]
    documents = Counter(pair for own in links for pair in set(own))
    most = {}
    for (x, _), n in documents.items():
        most[x] = max(n, most.get(x, 0))
    want = {k: (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs),
                sum(documents[p] == most[p[0]] for p in pairs), sum(documents[p] for p in pairs), text_of(own))
            for k, (own, pairs) in enumerate(zip(found, links))}
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    got = align_tokens(docs_of(TEXTS), *files).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert len(got) == len(TEXTS)
    assert {r.doc_id: tuple(r[name] for name in names) for r in got} == want
    assert align_tokens(docs_of(TEXTS).limit(0), *files).count() == 0

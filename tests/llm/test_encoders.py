import os
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrine.llm import elias_fano
from vitrine.llm.pieces import PieceEncoder, encode_documents
from vitrine.llm.queries import tokenizer_file
from vitrine.llm.token_files import read_tokens, word_encoder, write_tokens

TEXTS = [
    None, "", " ", "the end", "  two  spaces\n\n next\tline \r\n", "it's don't x². m².", "日本 語🎉é" * 40,
    "x" * 4000, "aaaaab" * 500, "<|endoftext|></s><0x0A> ▁a ▁▁ b", "a\x00b\x1cc\x85d　e", "the end",
    "3.14,15 (a)b_c __x__ e.g. U.S.", "ﬁ Ａ ①",
]


unchanged_tokenizer = lru_cache(1)(Tokenizer.from_str)


@pytest.fixture(scope="module")
def pieces():
    return PieceEncoder(tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="abeht ▁.,²'\n0", max_size=60))
def test_piece_ids_equal_the_library(pieces, text):
    assert pieces.encode(text) == pieces.processor.encode(text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="abeht ▁.,²'\n\t\r0", max_size=60)
       | st.lists(st.sampled_from(["<|endoftext|>", " ", "\n", "the", "<|", "é."]), max_size=9).map("".join))
def test_word_ids_equal_the_library(text):
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    own = word_encoder(tokenizer)
    assert np.frombuffer(own.encode(text), own.kind).tolist() == unchanged_tokenizer(tokenizer).encode(
        text, add_special_tokens=False).ids


def test_encode_documents(docs_of):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    rows = encode_documents(docs_of(TEXTS), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = library.encode(TEXTS[r.doc_id] or "")
        assert (r.ids, r.decoded) == (want, library.decode(want))


def test_token_files_round_trip(spark, docs_of, tmp_path):
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(tokenizer)
    rows = [(90 - 7 * i, text) for i, text in enumerate(TEXTS)] + [(90, "again"), (None, "no id")]
    path = str(tmp_path / "tokens")
    write_tokens(docs_of(rows), path, tokenizer, end_id=2)
    got = read_tokens(spark, path).orderBy("start").collect()
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, ids))
        start += len(ids)
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    empty = str(tmp_path / "empty")
    write_tokens(docs_of(TEXTS).limit(0), empty, tokenizer, end_id=2)
    assert read_tokens(spark, empty).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 10**9) | st.integers(0, 3), max_size=700))
def test_elias_fano_round_trip(values):
    values = sorted(values)
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert coded.select(np.arange(len(values))).tolist() == values
    assert coded.select(np.arange(len(values))[::-7]).tolist() == values[::-7]
    with pytest.raises(IndexError):
        coded.select([len(values)])

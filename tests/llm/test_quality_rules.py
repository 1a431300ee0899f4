import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.llm.quality_rules import assess_documents, passing_documents

LONG = " ".join(f"the w{i}x" for i in range(40))
CASES = [
    None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x " * 200, LONG, LONG + " $ $ # <a|b>",
    "one two\none two\r\none two\n\n \none two", "a b c d", "é" * 5000, LONG + "\n" + LONG,
    "a b c d a b c a b\x0bc\x0cd", ("word " * 7 + "\n") * 3000,
]


def counted(text):
    """The counts worked out word by word."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def check(docs_of, texts):
    rows = assess_documents(docs_of(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == counted(texts[r.doc_id]), texts[r.doc_id]
        assert r.kept == (not r.base_failed and not r.broken_rules)


def test_counts_match_brute_force(docs_of):
    check(docs_of, CASES)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="ab \n\t#!.", max_size=60), min_size=1, max_size=40))
def test_counts_match_brute_force_on_random_texts(docs_of, texts):
    check(docs_of, texts)


def test_passing_documents_keep_all_columns(docs_of):
    docs = docs_of([LONG, None, "!! ".join(LONG.split()), LONG, "short"])
    kept = passing_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert passing_documents(docs.limit(0)).count() == 0

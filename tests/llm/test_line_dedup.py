import hashlib
import random

from vitrine.llm.line_dedup import repeated_runs, without_repeated_runs


def brute(texts, least):
    """Removes every run of enough words that occurred before, by comparing the texts of all runs,
    and blank lines between removed lines."""
    seen, out = {}, {}
    for doc, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        full = [k for k, line in enumerate(lines) if line.encode().split()]
        gone = set()
        for i in range(len(full)):
            run, words = hashlib.sha256(), 0
            for j in range(i, len(full)):
                run.update(lines[full[j]].encode() + b"\n")
                words += len(lines[full[j]].encode().split())
                if words >= least:
                    first = seen.setdefault(run.digest(), (doc, full[j]))
                    if first[0] != doc or full[i] > first[1]:
                        gone.update(full[i:j + 1])
        if gone:
            for k in set(range(len(lines))) - set(full):
                sides = [max((f for f in full if f < k), default=None), min((f for f in full if f > k), default=None)]
                if all(side is None or side in gone for side in sides):
                    gone.add(k)
        out[doc] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def cleaned(docs, least):
    return {r.doc_id: r.text for r in without_repeated_runs(docs, least).collect()}


def test_equals_comparing_all_runs(docs_of):
    rng = random.Random(3)
    pool = ["a b", "c", "d e f", "g h", "", "i", "j k l m n o p q", " ", "é r\x0bs"]
    texts = dict(enumerate("\n".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(60)))
    texts |= {60: None, 61: "", 62: "\n\n", 63: "x\n" * 500, 64: texts[7], 65: "word " * 30000}
    texts[66] = texts[65] + "\nnew"
    docs = docs_of(list(texts.items()))
    assert cleaned(docs, 5) == brute(texts, 5)
    assert without_repeated_runs(docs).columns == docs.columns


def test_later_copies_end_up_empty(docs_of):
    shared = "one two three four five six\nseven eight nine ten eleven"
    text = f"a first line of its own\n\n{shared}\n\nthe tail\nof it\n"
    docs = docs_of([shared, text, text, f"new\n{text}\nmore"])
    # The shared lines occur first without the tail, which goes all the same.
    assert cleaned(docs, 10) == {
        0: shared, 1: "a first line of its own\n\n\nthe tail\nof it\n", 2: "", 3: "new\n\nmore"}


def test_repeated_rows_and_empty_tables(docs_of):
    line = " ".join(f"w{i}" for i in range(60))
    docs = docs_of([(1, line), (1, line), (2, f"{line}\nown words"), (None, line), (3, "own words")])
    got = sorted(((r.doc_id, r.text) for r in without_repeated_runs(docs).collect()), key=str)
    assert got == [(1, line), (1, line), (2, "own words"), (3, "own words"), (None, line)]
    assert repeated_runs(docs.limit(0)).count() == 0

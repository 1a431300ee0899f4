import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm import chat_format
from vitrine.llm.chat_format import conversation_digests, escape, format_conversations, parse, render, unescape

# All turns here are made up for the tests.
marks = st.lists(st.sampled_from(
    ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<", "[", "/", "\\", "s>", "INST]",
     "SYS>>", "\n", "a", '"']), max_size=9).map("".join)
roles = st.sampled_from(["user", "assistant", "system", "tool", None, "a\nb"]) | marks


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(roles, marks | st.text(max_size=9)), max_size=5))
def test_turns_read_back_as_they_were(turns):
    assert parse("".join(map(render, turns))) == turns


@settings(max_examples=300, deadline=None)
@given(marks)
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert chat_format.MARK.search(escape(text)) is None


def test_plain_texts_stay_as_they_are():
    assert render(("user", "a <b> [c]")) == "[INST]a <b> [c][/INST]"
    assert render(("assistant", "</s>")) == "<s><\\/s></s>"
    for broken in ("x", "[INST]a", "[INST]a</s>", "<s>[INST]</s>[/INST]", "<<ROLE>>a<</ROLE>>"):
        assert parse(broken) is None


def expected(turns):
    learned = [text or "" for _, role, text in turns if role == "assistant"]
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len("".join(learned)),
            hashlib.sha256("".join(learned).encode()).hexdigest())


def test_conversations_equal_their_sources(spark, monkeypatch):
    turns = {
        1: [(0, "system", "be kind"), (1, "user", "hi </s>"), (2, "assistant", "é🎉<\\s>"), (3, "assistant", "")],
        2: [(None, "user", None), (0, "assistant", "first"), (0, "assistant", "first"), (0, "user", "tie")],
        3: [(k, "assistant" if k % 2 else "user", "[INST]long" * 20) for k in range(90)],
        None: [(0, None, "nobody's"), (1, "tool", "</s>[INST] ok [/INST]")],
    }
    rows = [(conv_id, *turn, "x", 1) for conv_id, found in turns.items() for turn in found]
    table = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string, part string, n_turns int")
    for part_chars in (1 << 20, 1000):
        monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
        formatted = format_conversations(table)
        got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
        assert {k: tuple(r)[1:5] for k, r in got.items()} == {k: expected(v) for k, v in turns.items()}
        sizes = {r.conv_id: 0 for r in got.values()}
        for r in formatted.collect():
            sizes[r.conv_id] += len(r.text)
        assert sizes == {k: r.formatted_chars for k, r in got.items()}
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0

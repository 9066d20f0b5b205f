"""Formatting is reversible. All turns here are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st

from moderato.llm import chat, jobs
from moderato.llm.common import read

BITS = st.lists(st.sampled_from([*chat.CONTROL, "<", "\\", "|im_end|>", "[", "/INST]", "s>", "\n", "é", " ok "]), max_size=12).map("".join)


@given(BITS)
@settings(max_examples=1500, deadline=None)
def test_escape_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROL)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb\\n", ""]), BITS), max_size=5))
@settings(max_examples=500, deadline=None)
def test_turns_read_back(turns):
    out = chat.Flattener()
    for role, text in turns:
        out.message(role, [{"type": "text", "text": text}])
    formatted = "".join(out.pieces)
    assert chat.read_back(formatted) == turns
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in out.loss] == [t for r, t in turns if r == "assistant"]


def test_attachments_keep_their_order(spark):
    part = "type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int"
    none = (None,) * 4
    parts = [("text", "see [IN", None, *none), ("text", "ST] ", None, *none), ("image", None, "a.png", 56, 30, None, None)]
    parts += [("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<struct<{part}>>")
    row = chat.format_conversations(rows).first()
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 25), ("document", "c.pdf", 2400)]
    assert all(row.formatted[a.position :].startswith(chat.PLACEHOLDERS[a.type]) for a in row.attachments)
    assert row.n_attachment_tokens == 2429
    assert chat.read_back(row.formatted) == [("user", "see [INST] <|image|><|audio|><|document|>")]


def test_given_conversations(spark, odd):
    rows = read(spark, odd, "conversations").collect()
    got = {r.conv_id: r for r in jobs.conversation_digests(read(spark, odd, "conversations")).collect()}
    assert set(got) == {r.conv_id for r in rows}
    for conv, result in got.items():
        own = [r for r in rows if r.conv_id == conv]
        own.sort(key=lambda r: (-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
        turns = [(r.turn, r.role or "", r.text or "") for r in own]
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert result.n_turns == len(turns)
        assert result.turns_sha256 == chat._sha("".join(f"{r}\n{t}\n" for _, r, t in turns))
        assert (result.loss_chars, result.loss_sha256) == (len(learned), chat._sha(learned))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert jobs.conversation_digests(empty).count() == 0

"""Chat formatting: round trips, spans found by comparison, and templates that rewrite history."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from autobattle.llm.chat_format import escape, format_conversations, instruction_template, lay_out, read_instructions, unescape

# Made-up texts that look like parts of control strings.
pieces = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE ", "[/ROLE]", "\\", "<", "[", "/", " ", "x", "y", "é\n"]), max_size=8)
texts = pieces.map("".join)
roles = st.sampled_from(["user", "assistant", "system", "", "odd ] role\n"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(roles, texts), max_size=5))
def test_formatted_turns_read_back_and_spans_hold_the_texts(turns):
    out = lay_out(instruction_template, turns)
    assert read_instructions(out.formatted) == turns
    assert out.rewritten_at is None
    assert [unescape(out.formatted[a:b]) for a, b in out.texts] == [text for _, text in turns]
    assert "".join(out.formatted[a:b] for a, b in out.turns) == out.formatted[len("<s>"):]


def test_escaped_texts_hold_no_control_string():
    assert escape("</s>[INST] ok [/INST] <\\s> [x]") == "<\\/s>[\\INST] ok [\\/INST] <\\\\s> [x]"


def plain(turns):
    return "".join(f"<{role}>{text.strip()}\n" for role, text in turns)


def system_last(turns):
    """Puts the system text in front of the last turn."""
    said = [t for t in turns if t[0] != "system"]
    system = "".join(text for role, text in turns if role == "system")
    return "".join(f"<{role}>{system if i == len(said) - 1 else ''}{text}\n" for i, (role, text) in enumerate(said))


def closing(turns):
    return plain(turns) + "<end>"


@pytest.mark.parametrize("template, rewritten_at", [(plain, None), (system_last, 0), (closing, 0)])
def test_rewritten_history_is_detected(template, rewritten_at):
    out = lay_out(template, [("system", "be brief"), ("user", " hi "), ("assistant", "hello"), ("user", "bye")])
    assert out.rewritten_at == rewritten_at
    if rewritten_at is None:
        assert [out.formatted[a:b] for a, b in out.texts] == ["be brief", "hi", "hello", "bye"]


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "b", "x"), (1, 0, "user", "a", "x"), (1, 1, "assistant", "b", "x"), (1, None, None, None, "x"),
        (2, 0, "assistant", "word " * 50_000, None), (None, 0, "user", "no id", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    out = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert set(out) == {1, 2}
    assert out[1].formatted == "<s>[ROLE ]  [/ROLE][INST] a [/INST] b</s> b</s>"
    assert [out[1].formatted[s.start : s.stop] for s in out[1].loss_spans] == ["b", "b"]
    assert len(out[1].turn_spans) == 4
    assert out[2].loss_spans[0].stop - out[2].loss_spans[0].start == 250_000
    rewritten = format_conversations(turns, closing).collect()
    assert {(r.rewritten_at, r.loss_spans) for r in rewritten} == {(0, None)}
    assert format_conversations(turns.limit(0)).collect() == []

"""Folding of event logs and reversible formatting; the turns are made up for the tests."""

from hypothesis import given
from hypothesis import strategies as st

from trafficlens.llm.chats import conversation_digests, formatted_conversations, read, render, unescape

PIECES = st.lists(st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", "\n", "/", "a", "é", "n"])).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), PIECES), PIECES)))
def test_reading_gives_the_turns_back(turns):
    text, spans = render(turns)
    assert read(text) == turns
    assert [unescape(text[s["start"] : s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]
    assert text.count("</s>") == len(turns) == text.count("<s>")


def test_events_fold_to_final_messages(spark):
    events = [
        (1, 5, 2, "delta", None, "lo"), (1, 4, 2, "start", "assistant", "hel"), (1, 1, 1, "start", "user", "hi"),
        (1, 2, 2, "start", "assistant", "a draft"), (1, 3, 2, "delta", None, " given up"), (1, 9, 1, "edit", None, "hi there"),
        (None, 1, 1, "start", None, None), (2, 1, 7, "delta", "user", "never started"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    out = formatted_conversations(log.selectExpr("*", "1 as formatted"))
    got = {r.conv_id: (read(r.formatted), r.loss_spans) for r in out.collect()}
    assert got[1][0] == [("user", "hi there"), ("assistant", "hello")]
    assert got[None] == ([("", "")], []) and got[2][0] == [("user", "never started")]
    digests = {r.conv_id: r for r in conversation_digests(out).collect()}
    assert digests[1].n_turns == 2 and digests[1].loss_chars == 5
    assert formatted_conversations(log.limit(0)).count() == 0

"""Chat logs folded into final conversations and written as training text.

A log has one event per row: `start` opens a message, or opens it anew when an
answer is regenerated, `delta` appends streamed text, `edit` replaces what the
message says. Events of a conversation are sorted by sequence number and folded;
the result is rendered as one string with the spans to learn from.

Each turn reads ``<s>role``, a line break, its text and ``</s>``. Where a text
has a control string, a backslash after its first character (one more, if it
has some already) keeps it from being read as one, and reading removes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CONTROL = r"(/?(?:s>|INST\]))"
ESCAPE, UNESCAPE = (re.compile(r"([<\[])" + slash + r"(\\*)" + CONTROL) for slash in ("", r"\\"))
LEARNT = "assistant"


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The conversation as one string, and the spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = "<s>" + escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"
        text = escape(text)
        if role == LEARNT:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += head, text, "</s>"
        at += len(head) + len(text) + 4
    return "".join(parts), spans


def read(formatted: str) -> list[tuple[str, str]]:
    """The turns that `render` wrote."""
    turns = []
    for turn in formatted.split("</s>")[:-1]:
        role, text = turn.removeprefix("<s>").split("\n", 1)
        role = re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))
        turns.append((role, unescape(text)))
    return turns


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rendered conversations from events sorted by conversation and sequence."""
    kind = None
    done, size = [], 0
    current, messages = None, {}

    def close():
        text, spans = render([(role, "".join(parts)) for role, parts in messages.values()])
        done.append((current, text, spans))
        return len(text)

    def batch():
        ids, texts, spans = zip(*done, strict=True)
        span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        columns = [pa.array(ids, kind), pa.array(texts, pa.string()), pa.array(spans, span)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss_spans"])

    begun = False
    for events in batches:
        kind = events.schema.field("conv_id").type
        for conv, message, what, role, text in zip(*(c.to_pylist() for c in events.columns), strict=True):
            if begun and conv != current:
                size += close()
                messages = {}
                if size > 1 << 24:
                    yield batch()
                    done, size = [], 0
            begun, current = True, conv
            if what == "start" or message not in messages:
                messages[message] = (role or "", [])
            if what == "edit":
                messages[message][1].clear()
            messages[message][1].append(text or "")
    if begun:
        close()
        yield batch()


def formatted_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of every conversation in the log.

    `events` has conv_id, seq, message, kind, role and text. Messages stand in
    the order of their first event. Null texts and roles count as empty, a null
    conv_id is a conversation of its own, and events of equal seq follow in the
    order of their other columns. An event on a message that was never started
    starts it. Spans count characters of `formatted`.
    """
    order = ["conv_id", "seq", "message", "kind", "role", "text"]
    log = events.select(*order).repartition("conv_id").sortWithinPartitions(*order).drop("seq")
    kind = events.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    return log.mapInArrow(_folded, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as counts and digests.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    the turns' roles and texts, each followed by a line break; the characters and
    digest of the unescaped text under the loss spans; the formatted length.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True):
                text = text.as_py()
                turns = read(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans.as_py())
                hashes = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learnt)]
                rows.append((len(turns), hashes[0], len(learnt), hashes[1], len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digests,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )

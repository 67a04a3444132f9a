"""Byte-pair encoding by a deterministic automaton, and decoding by its arc labels.

Read as a machine over tokens, a byte-pair vocabulary starts with one arc per
byte. Each merge (x, y), in order, is a gadget: where an x-arc meets a y-arc, the
y-arc is cut and one arc labelled xy leads across both. A string then has one
path, its encoding. All arcs of a full vocabulary would be billions, so
`follows` derives an arc when it is first needed, by undoing gadgets from the
latest back.

Words are read byte by byte. A state of the byte automaton is the longest
suffix that can still grow into a token, with the last token of each prefix
ending there. Each state and transition is built once and kept in a table, so
that reading a word costs one table look-up per byte.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pattern by which byte-level BPE vocabularies split text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
STATES_MOST = 400_000
# Words are remembered up to this length and number, which bounds their memory; longer ones seldom come again.
WORD_LENGTH = 40
WORDS_MOST = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Encodes texts as token ids and decodes them; its tables fill as words are met."""

    def __init__(self, definition: str):
        """definition: the JSON text of a byte-level BPE tokenizer file."""
        parts = json.loads(definition)
        letters = _byte_letters()
        vocabulary, model = parts["model"]["vocab"], parts["model"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        plain = {t: i for t, i in vocabulary.items() if t not in self.special}
        self.label = {i: bytes(letters[c] for c in t) for t, i in plain.items()}
        self.label |= {i: t.encode() for t, i in self.special.items()}
        self.token = {self.label[i]: i for i in plain.values()}
        self.merges, self.made = {}, {}
        for rank, merge in enumerate(model["merges"]):
            x, y = (vocabulary[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = self.token[self.label[x] + self.label[y]]
            if whole in self.made:
                raise ValueError(f"two merges make the token {self.label[whole]!r}")
            self.merges[x, y], self.made[whole] = rank, (rank, x, y)
        beginnings = {t[:n] for t in self.token for n in range(len(t) + 1)}
        self.beginnings = {t: t for t in beginnings}  # states share these bytes
        if unknown := [b for b in range(256) if bytes([b]) not in self.token]:
            raise ValueError(f"bytes without a token: {unknown}")
        self._reset()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("arcs", "states", "number", "next", "last", "words", "chunks")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._reset()

    def _reset(self):
        self.arcs: dict[int, bool] = {}
        start = (b"", (None,))
        self.states, self.number, self.last = [start], {start: 0}, array("i", [0])
        self.next: dict[int, int] = {}  # by 256 * state + byte: one table takes far less memory than one a state
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def follows(self, a: int, b: int, merged: int) -> bool:
        """Whether token b has an arc after token a once the first `merged` merges are done."""
        if self.merges.get((a, b), merged) < merged:
            return False
        a_rank, _, a_end = self.made.get(a, (-1, 0, 0))
        b_rank, b_start, _ = self.made.get(b, (-1, 0, 0))
        if a_rank == b_rank == -1:
            return True
        if b_rank >= a_rank:  # of overlapping equal pairs the left one is merged
            return self.follows(a, b_start, b_rank + 1)
        return self.follows(a_end, b, a_rank)

    def _grow(self, state: int, byte: int) -> int:
        """Build the transition from `state` on `byte`."""
        suffix, lasts = self.states[state]
        suffix += bytes([byte])
        for length in range(len(suffix), 0, -1):
            token, before = self.token.get(suffix[-length:]), lasts[length - 1]
            if token is None:
                continue
            if before is None:
                break
            arc = self.arcs.get(before << 32 | token)
            if arc is None:
                arc = self.arcs[before << 32 | token] = self.follows(before, token, len(self.merges))
            if arc:
                break
        while suffix not in self.beginnings:
            suffix = suffix[1:]
        found = self.beginnings[suffix], (token, *lasts[: len(suffix)])
        number = self.number.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
            self.last.append(token)
        self.next[state << 8 | byte] = number
        return number

    def _word(self, word: str) -> bytes:
        """The word's token ids as 32-bit integers."""
        if len(self.states) > STATES_MOST:
            self._reset()
        if len(self.words) > WORDS_MOST:
            self.words = {}
        state, steps, lasts = 0, self.next, []
        for byte in word.encode():
            to = steps.get(state << 8 | byte)
            state = self._grow(state, byte) if to is None else to
            lasts.append(state)
        ids, at = [], len(lasts)
        while at:
            token = self.last[lasts[at - 1]]
            ids.append(token)
            at -= len(self.label[token])
        ids = array("i", reversed(ids)).tobytes()
        if len(word) <= WORD_LENGTH:
            self.words[word] = ids
        return ids

    def _split(self, text: str) -> bytes:
        """Ids of any text without special tokens, split into words by pattern."""
        return b"".join([self.words.get(word) or self._word(word) for word in WORDS.findall(text)])

    def _chunk(self, chunk: str) -> bytes | None:
        """Ids of a space and the text up to the next one; None if more white space touches either space."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return None
        if len(self.chunks) > WORDS_MOST:
            self.chunks.clear()
        ids = self._split(" " + chunk)
        if len(chunk) <= WORD_LENGTH:
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text; special tokens' strings in it become those tokens."""
        if self.special and any(s in text for s in self.special):
            split = regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
            parts = [np.array([self.special[p]], np.int32) if i % 2 else self.encode(p) for i, p in enumerate(split)]
            return np.concatenate(parts)
        first, *chunks = text.split(" ")
        ids = [self.chunks.get(chunk) or self._chunk(chunk) for chunk in chunks]
        if None in ids or first[-1:].isspace():
            return np.frombuffer(self._split(text), np.int32)
        return np.frombuffer(self._split(first) + b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids' arcs, joined; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.label.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _column_kinds(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def _encode(tokenizer: Tokenizer, batch: pa.RecordBatch) -> pa.RecordBatch:
    """`batch` with `token_ids` in place of `text`."""
    ids = [tokenizer.encode(t.as_py() or "") for t in batch.column("text")]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
    return batch.drop_columns(["text"]).append_column("token_ids", lists)


def _decode(tokenizer: Tokenizer, batch: pa.RecordBatch) -> pa.RecordBatch:
    """`batch` with the `text` of `token_ids`."""
    texts = [tokenizer.decode(t.values.to_numpy()) if t.is_valid else "" for t in batch.column("token_ids")]
    return batch.append_column("text", pa.array(texts, pa.string()))


def _mapped(df: DataFrame, tokenizer: Tokenizer, steps: tuple, schema: str) -> DataFrame:
    """`df` after all `steps`, taken in one Python worker so that a task fills one set of tables."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for step in steps:
                    some = step(shared.value, some)
                yield some

    return df.mapInArrow(work, schema)


def encoded(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """`docs` with `token_ids array<int>` in place of `text`; a null text counts as empty."""
    docs = docs.drop("token_ids")
    return _mapped(docs, tokenizer, (_encode,), f"{_column_kinds(docs.drop('text'))}token_ids array<int>")


def decoded(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """`tokens` with the `text` of `token_ids`; null ids count as none."""
    tokens = tokens.drop("text")
    return _mapped(tokens, tokenizer, (_decode,), f"{_column_kinds(tokens)}text string")


def encoded_and_decoded(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """`docs` with `token_ids`, and as `text` what these decode to; a null text counts as empty."""
    docs = docs.drop("token_ids")
    schema = f"{_column_kinds(docs.drop('text'))}token_ids array<int>, text string"
    return _mapped(docs, tokenizer, (_encode, _decode), schema)


def token_digests(docs: DataFrame, path: str, *more: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row of `docs`.

    The digests are of the decimal ids joined by commas, and of the text that
    decoding them gives, so that two tokenizers or two copies of a corpus can be
    compared without their tokens. `path` is a byte-level BPE tokenizer file
    that the driver can read. `more` names further columns to return: token_ids
    or text.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer(file.read())
    both = encoded_and_decoded(docs.select("doc_id", "text"), tokenizer)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        *more,
    )


def tokenized_documents(spark, folder: str, path: str | None = None) -> DataFrame:
    """Token counts and digests of the whole documents table.

    `path` defaults to byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), path)

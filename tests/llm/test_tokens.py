"""Token ids and texts against the tokenizers library; texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc

import pytest
import tokenizers

from trafficlens.llm.tokens import Tokenizer, decoded, encoded, token_digests


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up(count):
    random.seed(9)
    words = ["the", "running", "don't", "<|endoftext|>", "internationalisation", " ", "\n\n", "Ärger", "12345", "漢字", "🎉", "\x1c", "\x85", "\xa0 x"]
    texts = ["".join(random.choices("abcdehilnorst ", k=random.randint(0, 40))) for _ in range(count)]
    texts += [" ".join(random.choices(words, k=8)) for _ in range(count)]
    texts += ["".join(chr(random.choice([random.randrange(32, 127), random.randrange(32, 0x3000)])) for _ in range(12)) for _ in range(count)]
    return texts + [c * n for c in "ax -\n" for n in (1, 2, 3, 17, 200)]


def test_ids_equal_the_library(path):
    with open(path) as file:
        ours = Tokenizer(file.read())
    theirs = tokenizers.Tokenizer.from_file(path)
    for text in made_up(3000):
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids, text
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_digests_of_whole_texts(spark, path):
    theirs = tokenizers.Tokenizer.from_file(path)
    texts = [*made_up(20), None, "word " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "y")
    docs = docs.selectExpr("*", "1 as token_ids", "'n' as n_tokens")
    for row in token_digests(docs, path).collect():
        ids = theirs.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        text = theirs.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text)]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_empty_table_and_round_trip(spark, path):
    with open(path) as file:
        tokenizer = Tokenizer(file.read())
    docs = spark.createDataFrame([(None, "a text"), (2, None), (2, None)], "doc_id long, text string")
    back = decoded(encoded(docs, tokenizer), tokenizer)
    assert sorted(r.text for r in back.collect()) == ["", "", "a text"]
    assert encoded(docs.limit(0), tokenizer).count() == 0


def test_long_texts_without_spaces_are_not_remembered(path):
    with open(path) as file:
        tokenizer = Tokenizer(file.read())
    chance = random.Random(2)
    texts = ["".join(chr(chance.randrange(0x4E00, 0x9FA0)) for _ in range(5000)) for _ in range(20)]
    assert [tokenizer.decode(tokenizer.encode(text)) for text in texts] == texts
    assert max(map(len, [*tokenizer.words, *tokenizer.chunks, ""])) <= 41


def test_states_take_little_memory(path):
    with open(path) as file:
        tokenizer = Tokenizer(file.read())
    random.seed(10)
    text = "".join(random.choices("abcdefghijklmnoprstuvwy", k=60_000))  # one word, too long to be remembered
    tracemalloc.start()
    tokenizer.encode(text)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used / len(tokenizer.states) < 500  # bytes

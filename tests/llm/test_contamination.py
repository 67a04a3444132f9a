"""Benchmark leaks against a comparison of every window with every item; texts are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from trafficlens.llm.contamination import leaks, without_leaks

WORDS = [f"word{i}" for i in range(300)]


def plain(docs, items):
    found = {}
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, target in items:
            target = (target or "").lower().split()
            size = min(5, len(target))
            span = min(len(target), len(words))
            if not size or span < size:
                continue
            own = Counter(tuple(target[i : i + size]) for i in range(len(target) - size + 1))
            for at in range(len(words) - span + 1):
                window = Counter(tuple(words[i : i + size]) for i in range(at, at + span - size + 1))
                similarity = (window & own).total() / (window | own).total()
                if similarity >= 0.8:
                    found[doc, item] = max(found.get((doc, item), 0), similarity)
    return found


def test_leaks_equal_all_windows(spark):
    random.seed(11)
    items = [(i, " ".join(random.choices(WORDS, k=random.randint(12, 60)))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "Just three WORDS"), (103, "word1 " * 20)]
    docs = []
    for doc in range(90):
        words = random.choices(WORDS, k=random.randint(0, 300))
        for _ in range(doc % 3):
            passage = random.choice(items[:30])[1].split()
            for _ in range(random.choice([0, 0, 1, 2])):
                passage[random.randrange(len(passage))] = random.choice(WORDS)
            cut = random.choice([0, 0, 1, 3])
            at = random.randint(0, len(words))
            words[at:at] = passage[cut:]
        docs.append((doc, " ".join(words)))
    docs += [(900, None), (901, ""), (902, "so just three words. just Three\nwords"), (903, "word1 " * 5000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"item_id": F.lit("x"), "keep": F.lit(None)})
    benchmark = spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit(5))
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in leaks(table, benchmark).collect()}
    want = {k: round(v, 9) for k, v in plain(docs, items).items()}
    assert got == want and len(want) > 40
    clean = without_leaks(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_items_without_an_id_are_found(spark):
    first, second, third = (" ".join(WORDS[i : i + 20]) for i in (0, 50, 100))
    docs = spark.createDataFrame([(1, f"{first} and {second} and {third}"), (2, second), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, first), (None, second), (7, third)], "item_id long, text string")
    got = sorted(((r.doc_id, r.item_id, r.first_word) for r in leaks(docs, items).collect()), key=repr)
    assert got == [(1, 7, 42), (1, None, 0), (1, None, 21), (2, None, 0)]
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert leaks(docs.limit(0), items).count() == 0
    assert leaks(docs, items.limit(0)).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == 1
    assert leaks(docs.union(docs), items).count() == 2

"""Text statistics against plain counts, and outliers on labelled and planted texts (made up for the tests)."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from trafficlens.llm.text_rules import ruled

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed]


def test_counts_equal_plain_ones(spark, odd):
    random.seed(4)
    made = ["".join(random.choices(["a", "b", "É🎉", " ", "\n", "\t", "\r", "\x0b", "\x1c", "\xa0", "#", "|"], k=random.randint(0, 90))) for _ in range(300)]
    made += [None, "", "a b c d e", "a b c d e a b c d e", "a " * 3000]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(made)], "doc_id long, text string, lang string, source string")
    docs = docs.unionByName(spark.read.parquet(os.path.join(odd, "documents.parquet")).selectExpr("doc_id + 10000 as doc_id", "text", "lang", "source"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = ruled(docs.withColumns({"words": F.lit(1), "grp": F.lit(2)})).collect()
    assert len(got) == docs.count()
    for row in got:
        assert [row[c] for c in COLUMNS] == plain(texts[row.doc_id]), texts[row.doc_id]
    assert ruled(docs.limit(0)).count() == 0


def test_outliers_go_and_clean_texts_stay(spark, data_root):
    random.seed(8)
    words = [f"{a}{b}" for a in ("ba", "ko", "lime", "ter") for b in ("ra", "n", "sto", "ling", "e")]
    rows = [(i, " ".join(random.choices(words, k=random.randint(60, 400))), "en", "s") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "###|$$$" for w in random.choices(words, k=200)), "en", "s") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in ruled(docs).collect() if r.kept} == set(range(400))

    folder = os.path.join(data_root, "sf0.1")
    verdicts = ruled(spark.read.parquet(f"{folder}/documents.parquet")).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r[0]: r[1] for r in verdicts.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.5


def test_small_groups_lose_their_outliers_too(spark, data_root):
    random.seed(9)
    words = [f"{a}{b}" for a in ("ba", "ko", "lime", "ter") for b in ("ra", "n", "sto", "ling", "e")]
    rows = [(i, " ".join(random.choices(words, k=random.randint(60, 400))), "en", f"s{i % 40}") for i in range(200)]
    rows += [(1000 + i, " ".join(w + "###|$$$" for w in random.choices(words, k=200)), "en", f"s{i}") for i in range(20)]
    rows += [(2000, rows[-1][1], "en", "alone"), (2001, rows[-1][1], "xx", "alone"), (300, rows[0][1], "xy", None), (301, rows[1][1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in ruled(docs).collect() if r.kept} == {*range(200), 300, 301}

    folder = os.path.join(data_root, "sf0.01")
    verdicts = ruled(spark.read.parquet(f"{folder}/documents.parquet")).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r[0]: r[1] for r in verdicts.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.2

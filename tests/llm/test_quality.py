"""Importance resampling on a small made-up corpus and on held-out labels."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm.quality import _kth_largest, good_documents, log_ratios, with_importance


@pytest.fixture(scope="module")
def corpus(spark):
    random.seed(2)
    good = lambda: " ".join(random.choices("the quiet garden keeps its old stone wall under rain".split(), k=60))
    bad = lambda: " ".join(random.choices("$$$ BUY!! CHEAP### now|now|now !!!! ~~~~ >>> click###".split(), k=60))
    rows = [(i, bad() if i % 5 == 0 else good()) for i in range(400)]
    labels = [(i, int(i % 5 != 0)) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_resembling_documents_stay(spark, corpus):
    docs, labels = corpus
    kept = {r.doc_id for r in good_documents(docs.withColumn("target", F.lit(1)), labels).collect()}
    assert kept == {i for i in range(400) if i % 5}


def test_importance_is_the_mean_log_ratio(spark, corpus):
    docs, _ = corpus
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "abc"), (903, "abcd" * 400_000)], "doc_id long, text string")
    ratios = log_ratios(docs, docs.where("doc_id < 100").select("doc_id"))
    texts = {r.doc_id: r.text for r in docs.union(odd).collect()}
    for row in with_importance(docs.union(odd), ratios).collect():
        data = (texts[row.doc_id] or "").encode()
        grams = [int.from_bytes(data[i : i + 4], "big") * 0x9E3779B1 % 2**32 >> 14 for i in range(len(data) - 3)]
        want = 200 * np.mean(ratios[grams]) if grams else 0
        assert abs(row.importance - want) < 1e-3


def test_kth_largest(spark):
    keys = np.r_[np.random.default_rng(1).normal(size=3000), np.full(500, 0.25)]
    table = spark.createDataFrame([(float(k),) for k in keys], "key double")
    for k in (1, 2, 1200, 1500, 3500):
        assert _kth_largest(table, k, few=10) == np.sort(keys)[-k]


def test_no_labels_and_empty_tables(spark, corpus):
    docs, labels = corpus
    assert good_documents(docs, labels.limit(0)).count() == 400
    assert good_documents(docs.limit(0), labels).count() == 0


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.where("doc_id % 2 = 0")
    kept = good_documents(docs, seen).select("doc_id", F.lit(1).alias("kept"))
    held_out = labels.where("doc_id % 2 = 1").join(kept, "doc_id", "left")
    found = {r.quality: r.share for r in held_out.groupBy("quality").agg(F.count("kept") / F.count("*")).toDF("quality", "share").collect()}
    assert found[1] > 0.97 and found[0] < 0.2

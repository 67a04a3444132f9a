"""Language predictions on held-out documents and odd texts (made up for the tests)."""

import os
import zlib

from pyspark.sql import functions as F

from trafficlens.llm.languages import identified


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    both = identified(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right = both.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99


def test_odd_rows(spark):
    rows = [(i, "the cat sat on the mat and slept" if i % 2 else "el gato duerme sobre la alfombra roja", "en" if i % 2 else "es") for i in range(200)]
    odd = [(900, None, "en"), (901, "", "en"), (902, "123 !!", "es"), (903, "é", None), (None, "the cat and the mat", None), (1, rows[1][1], "en"), (904, "the mat " * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = identified(docs).collect()
    assert len(got) == 207 and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in (900, 901, 902)] == ["und"] * 3 and found[903] in ("en", "es")
    assert found[None] == found[904] == "en" and all(found[i] == ("en" if i % 2 else "es") for i in range(200))
    assert {r.lang_pred for r in identified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert identified(docs.limit(0)).count() == 0

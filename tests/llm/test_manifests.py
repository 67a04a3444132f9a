"""Manifests equal those of a plain recursion over the same rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.manifests import manifest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """(root, siblings of each leaf from below)."""
    owners, nodes, siblings = [[i] for i in range(len(leaves))], leaves, [[] for _ in leaves]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for one in pair:
                for leaf in owners[one]:
                    siblings[leaf] += [(nodes[other], other < one) for other in pair if other != one] or [None]
        owners = [sum((owners[i] for i in pair), []) for pair in pairs]
        nodes = [digest(*(nodes[i] for i in pair)) for pair in pairs]
    return nodes[0], siblings


def plain_manifest(rows):
    """{doc_id: (leaf, subroot, root, proof, folded root)} for rows (doc_id, lang, leaf, received)."""
    order = lambda lang: (lang is not None, (lang or "").encode())
    langs = sorted({r[1] for r in rows}, key=order)
    trees = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: r[0]) for lang in langs}
    built = {lang: plain_tree([r[2] for r in tree]) for lang, tree in trees.items()}
    root, above = plain_tree([built[lang][0] for lang in langs])
    found = {}
    for lang, outer in zip(langs, above, strict=True):
        for row, inner in zip(trees[lang], built[lang][1], strict=True):
            own = row[3]
            for step in inner + outer:
                own = digest(own) if step is None else digest(step[0], own) if step[1] else digest(own, step[0])
            proof = digest(*(step[0] for step in inner + outer if step))
            found[row[0]] = (row[2], built[lang][0], root, proof, own)
    return found


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_a_plain_recursion(spark, levels):
    langs = ["en"] * 23 + ["fr"] * 8 + [None] * 5 + ["é"] + ["z"] * 2
    rows = [(i * 7919 % 1009, lang, digest(str(i)), digest(str(i + (i % 5 == 0)))) for i, lang in enumerate(langs)]
    leaves = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, received string").repartition(3)
    got = {r.doc_id: r for r in manifest(leaves, levels).collect()}
    want = plain_manifest(rows)
    assert {i: tuple(r)[1:-1] for i, r in got.items()} == want
    assert all(r.verified == (r.folded_root == r.root) for r in got.values())
    assert sorted(i for i, r in got.items() if not r.verified) == sorted(r[0] for r in rows if r[2] != r[3])


def test_one_row_is_its_own_root(spark):
    row = manifest(spark.createDataFrame([(2**60 + 1, "en", "ab", "ab")], "doc_id bigint, lang string, leaf string, received string")).first()
    assert tuple(row) == (2**60 + 1, "ab", "ab", "ab", digest(), "ab", True)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    kind = "doc_id bigint, lang string, leaf string, received string, tree string, place int, id int"
    rows = [(None, None, "a", "a"), (2**60 + 1, None, "b", "c"), (2**60 + 1, None, "b", "b"), (2**60 + 1, None, "b", "b")]
    got = manifest(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], kind)).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (2**60 + 1, False), (2**60 + 1, True), (2**60 + 1, True)]
    assert manifest(spark.createDataFrame([], kind)).isEmpty()


def test_row_digest_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (None, "-"), (None, None)], "n bigint, text string")
    got = [r[0] for r in rows.select(row_digest(F.col("n"), F.col("text"))).collect()]
    assert got == [digest("1:12:é"), digest("-1:-"), digest("--")]

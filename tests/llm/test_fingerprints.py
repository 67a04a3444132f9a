"""SimHash groups against a comparison of all pairs; texts are made up for the tests."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from trafficlens.llm.fingerprints import linked_fingerprints, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable for each (id, fingerprint), all pairs compared."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if group[j] < group[i] and (a ^ b).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_all_pairs(spark):
    random.seed(5)
    rows = []
    for base in range(25):
        words = random.choices(WORDS, k=120)
        for _ in range(6):
            copy = list(words)
            for _ in range(random.choice([0, 1, 1, 2, 3])):
                copy[random.randrange(120)] = random.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "É x y\x1cz"), (906, "a " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit(1))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    groups = plain_groups(prints, 3)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints}
    assert len(set(groups.values())) < len(rows) - 30


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_dense_and_sparse_fingerprints_are_all_linked(spark, radius):
    random.seed(radius)
    center = random.getrandbits(64)
    values = {center ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 3))) for _ in range(500)}
    values |= {random.getrandbits(64) for _ in range(200)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = linked_fingerprints(spark.createDataFrame(signed, "fingerprint long"), radius).collect()
    found = {v: v for v, in signed}

    def top(v):
        while found[v] != v:
            v = found[v]
        return v

    for a, b in links:
        found[top(a)] = top(b)
    want = plain_groups([(v, v & (2**64 - 1)) for v, in signed], radius)
    groups = {}
    for v, in signed:
        groups.setdefault(top(v), set()).add(want[v])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "q r s t u")], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.component_id or -1) for r in near_duplicates(docs).collect())
    assert got == [(False, 4), (False, 4), (True, -1), (True, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0

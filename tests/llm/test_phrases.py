"""Collocations equal those of a plain count over the same texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from trafficlens.llm import phrases
from trafficlens.llm.phrases import collocations


def plain_collocations(docs, longest, least):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *found[i : i + size]) for i in range(len(found) - size + 1))
    chosen = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    rows = set()
    for (lang, *own), a in chosen.items():
        cuts = [(counts[lang, *own[:k]], counts[lang, *own[k:]]) for k in range(1, len(own))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        longer = [n for (other, *p), n in chosen.items() if other == lang and len(p) > len(own)
                  and any(p[i : i + len(own)] == own for i in range(len(p)))]
        if not any(100 * n >= 50 * a for n in longer):
            rows.add((lang, " ".join(own), a, l, r, totals[lang], score))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with fixed phrases, odd white space, punctuation and letters beyond ASCII."""
    chance = random.Random(5)
    vocabulary = ["New York", "new york city", "São", "a", "a", "b", "ÉCOLE", "le", "x|y", "\x00", "hot dog stand"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", " ", " \x1f "]
    made = ["".join(chance.choice(vocabulary) + chance.choice(joints) for _ in range(chance.choice([0, 3, 80]))) for _ in range(150)]
    return [(chance.choice(["en", "fr", None]), text) for text in made] + [("en", None), ("de", ""), ("de", "a " * 500)]


@pytest.mark.parametrize(("longest", "head"), [(3, phrases.HEAD), (3, 6), (4, phrases.HEAD), (2, 0)])
def test_equals_a_plain_count(spark, texts, longest, head):
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, uses int").repartition(3)
    got = {tuple(r) for r in collocations(docs, longest=longest, head=head).collect()}
    want = plain_collocations(texts, longest, 10)
    assert len(want) > 20 and got == want


def test_dense_and_sparse_tiles_count_alike(spark):
    ranks = phrases.Ranks(spark.range(3000).selectExpr("'en' lang", "3000 - id uses", "id key"), phrases.HEAD)
    chance = np.random.default_rng(3)
    left, right = (np.minimum(chance.geometric(0.004, 300_000), 2999).astype(np.uint64) for _ in range(2))
    found = Counter()
    for cells in phrases._cells(left, right, ranks, ranks):
        found.update({(a, b): n for a, b, n in zip(*(c.tolist() for c in cells), strict=True)})
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_no_rows_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()

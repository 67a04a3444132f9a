"""Groups of similar texts equal those of comparing all pairs."""

import random
import re

import pytest

from trafficlens.llm.overlaps import similar_documents


def plain_groups(docs, size, percent):
    sets = []
    for _, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    group = list(range(len(docs)))
    for j, b in enumerate(sets):
        for i in range(j):
            if group[i] != group[j] and b and 100 * len(sets[i] & b) >= percent * len(sets[i] | b):
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(docs, group, strict=True):
        least[g] = min(doc, least.get(g, doc))
    return {(doc, len(s), least[g]) for (doc, _), s, g in zip(docs, sets, group, strict=True)}


def made_texts(seed):
    """Made-up texts: families with few or many changed words, a shared passage, and very short ones."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdeéZ", k=4))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "one two three", "one two three", "one two three four", "a b c d e f g h i j"]
    for length in (9, 10, 14, 30, 40, 100, 300):
        base = [word() for _ in range(length)]
        for _ in range(14):
            own = list(base)
            for _ in range(chance.choice([0, 1, 1, 2, max(1, length // 25), length // 10])):
                own[chance.choice([0, -1, chance.randrange(length)])] = word()
            texts.append(chance.choice([" ", "\n", "  "]).join(own))
    texts += [" ".join(passage + [word() for _ in range(chance.randrange(14))]) for _ in range(40)]
    texts += [" ".join([word() for _ in range(200)] + passage) for _ in range(20)]
    chance.shuffle(texts)
    return [(2**60 + i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("seed", "percent"), [(1, 85), (2, 85), (3, 60)])
def test_equals_comparing_all_pairs(spark, seed, percent):
    texts = made_texts(seed)
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id bigint, text string, set_id string, n int").repartition(3)
    got = {tuple(r) for r in similar_documents(docs, percent=percent).collect()}
    want = plain_groups(texts, 4, percent)
    assert got == want
    assert len({c for *_, c in want}) < len(want)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    kind = "doc_id bigint, text string"
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (5, "other words stand here"), (7, "A b c d  e"), (None, None)]
    got = [tuple(r) for r in similar_documents(spark.createDataFrame(rows, kind)).collect()]
    assert sorted(got, key=str) == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (5, 1, 5), (7, 2, 5), (None, 0, None)], key=str)
    assert similar_documents(spark.createDataFrame([], kind)).isEmpty()

"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of one tree per language, and the trees' roots, in order of
language, are leaves of a last tree. A node is the SHA-256 of its two children's
hexadecimal digests, or of one where a level has an odd node left. Whoever holds
the root can check a single row by hashing it with the siblings on its way up.

A tree is cut into blocks of 2 ** LEVELS consecutive leaves. Each block is reduced
to its top node; the tops are nodes of a smaller tree, handled in the same way.
Then leaves and the nodes outside that their block needs meet in one group per
block, which finishes proofs and folds received rows up to the root.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.ordering import numbered
from trafficlens.llm.storage import stored

LEVELS = 12
NODES = "tree string, place bigint, total bigint, digest string"
STEPS = "tree string, place bigint, steps array<string>, top string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes and a colon, a null as a dash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], count: int) -> list[list[str]]:
    """The nodes of a block, level by level, `count` levels up."""
    levels = [digests]
    for _ in range(count):
        below = levels[-1]
        levels.append([_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _steps(levels: list[list[str]], at: int) -> list[str]:
    """The siblings on the way up from a leaf, each after the side it stands on; an odd node has none."""
    steps = []
    for nodes in levels[:-1]:
        sibling = at ^ 1
        steps.append(("<" if sibling < at else ">") + (nodes[sibling] if sibling < len(nodes) else ""))
        at >>= 1
    return steps


def _folded(digest: str, steps: list[str]) -> str:
    return reduce(lambda own, s: _digest(s[1:], own) if s[0] == "<" else _digest(own, s[1:]), steps, digest)


class _Blocks:
    """Work on blocks of 2 ** levels consecutive nodes of a tree."""

    def __init__(self, levels: int):
        self.levels = levels

    def key(self) -> Column:
        return F.shiftright("place", self.levels).alias("block")

    def nodes(self, frame: pd.DataFrame) -> list[list[str]]:
        """All levels of a sorted block; a tree of one block ends at its root."""
        return _levels(frame["digest"].tolist(), min(self.levels, (int(frame["total"].iloc[0]) - 1).bit_length()))

    def tops(self, nodes: DataFrame) -> DataFrame:
        """The top node of every block, as a node of the tree above."""

        def top(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values("place")
            tree, place, total = frame[["tree", "place", "total"]].iloc[0]
            blocks = -(-total // (1 << self.levels))
            return pd.DataFrame([(tree, place >> self.levels, blocks, self.nodes(frame)[-1][0])], columns=["tree", "place", "total", "digest"])

        return stored(nodes.select("tree", "place", "total", "digest").groupBy("tree", self.key()).applyInPandas(top, NODES), "tree-tops")

    def steps(self, nodes: DataFrame) -> DataFrame:
        """(tree, place, steps, top): the siblings of each node up to its tree's root, and that root."""
        if nodes.where("total > 1").isEmpty():
            return nodes.select("tree", "place", F.array().cast("array<string>").alias("steps"), F.col("digest").alias("top"))

        def joined(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            own = own.sort_values("place")
            levels, outer = self.nodes(own), list(above["steps"].iloc[0])
            steps = [_steps(levels, at) + outer for at in range(len(own))]
            return pd.DataFrame({"tree": own["tree"], "place": own["place"], "steps": steps, "top": above["top"].iloc[0]})

        above = self.steps(self.tops(nodes))
        grouped = nodes.select("tree", "place", "total", "digest").groupBy("tree", self.key())
        return stored(grouped.cogroup(above.groupBy("tree", "place")).applyInPandas(joined, STEPS), "tree-steps")


def _proved(blocks: _Blocks):
    """Proofs of a block's leaves, from its nodes and the steps from its top to the root."""

    def prove(own: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        above, subroot, root = outer[["steps", "subroot", "root"]].iloc[0]
        levels, above, roots, rows = blocks.nodes(own), list(above), {}, []
        for at, received in enumerate(own["received"]):
            steps = _steps(levels, at)
            top = _folded(received, steps)
            if top not in roots:
                roots[top] = _folded(top, above)
            rows.append((_digest(*(s[1:] for s in steps + above)), roots[top]))
        proofs = pd.DataFrame(rows, columns=["proof_sha256", "folded_root"], index=own.index)
        return own[["id", "digest"]].assign(subroot=subroot, root=root, **proofs)

    return prove


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proof and verdict for every row of `leaves(doc_id, lang, leaf, received)`.

    `leaf` is the digest of a row as published, `received` that of the row to be
    checked. Leaves are ordered by doc_id, those that share one by digest.
    A null doc_id comes first; a null `lang` is a language of its own, before all
    others. Returns doc_id, leaf, subroot (of the language), root,
    proof_sha256 (digest of all siblings up to the root), folded_root (from
    `received` and these siblings) and verified. An empty table has no rows
    and no root. Other columns are ignored.
    """
    blocks, kind = _Blocks(levels), leaves.schema["doc_id"].dataType
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "received")
    rows = numbered(rows, "tree", "doc_id", "digest", "received")
    inner = blocks.steps(blocks.tops(rows))

    roots = inner.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    roots = stored(numbered(roots, "tree", "name"), "subroots")
    across = blocks.steps(roots).select("place", F.col("steps").alias("last"), F.col("top").alias("root"))
    across = roots.select("name", "place", F.col("digest").alias("subroot")).join(across, "place").drop("place")
    outer = inner.join(across, F.col("tree") == F.col("name"))
    outer = outer.select("tree", "place", F.concat("steps", "last").alias("steps"), "subroot", "root")

    # Ids pass through pandas as text, which keeps large ones exact beside nulls.
    rows = rows.withColumn("id", F.col("doc_id").cast("string")).drop("doc_id")
    proofs = rows.groupBy("tree", blocks.key()).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        _proved(blocks), "id string, digest string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proofs.select(
        F.col("id").cast(kind).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

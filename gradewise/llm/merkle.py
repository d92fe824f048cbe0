"""A Merkle manifest of a dataset: one root digest, and for every document a proof that it belongs to it.

Each document is a leaf; the documents of a group (a language, say) form a tree of
their own, whose subroots form the tree of the dataset.  In every tree, each run
of eight consecutive nodes becomes one node of the next level until one is left.

Trees are cut into superblocks of some levels, so that no task sees a whole tree.
On the way up each superblock is reduced to its top node, and the tops are the
nodes of the next, much smaller stage.  On the way down each superblock meets the
path of its top node in a cogroup, which is all that it needs of the other
superblocks: there its levels are built, proofs are joined and leaves are folded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from gradewise.llm.numbering import numbered
from gradewise.llm.stored import stored
from gradewise.operators.joins import lookup_join

RUN_BITS = 3  # a run has 2 ** 3 nodes


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value as byte length, colon and text, or ``-`` for null."""
    values = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in values)), 256)


def _digest(texts: Sequence[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree_height(nodes: int) -> int:
    """Levels above the leaves of a tree."""
    return -(-(nodes - 1).bit_length() // RUN_BITS)


def build_levels(digests: Sequence[str], height: int) -> list[list[str]]:
    """The nodes of every level, the given ones first."""
    levels = [list(digests)]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest(below[i : i + 8]) for i in range(0, len(below), 8)])
    return levels


def siblings(levels: Sequence[Sequence[str]], place: int) -> list[str]:
    """For each level below the top, what stands before and after the node's ancestor in its run."""
    path = []
    for nodes in levels[:-1]:
        first = place >> RUN_BITS << RUN_BITS
        path += ["".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])]
        place >>= RUN_BITS
    return path


def fold(digest: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(path[::2], path[1::2]):
        digest = _digest((before, digest, after))
    return digest


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Stages of ``(tree, place, n, digest)``, from all nodes up to one for each tree of ``n`` nodes."""
    bits = RUN_BITS * block_levels

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, place, n = (int(rows[x].iat[0]) for x in names[:3])
        return pd.DataFrame([(tree, place >> bits, (n - 1 >> bits) + 1, _levels(rows, block_levels)[-1][0])], columns=names)

    names, stages = ["tree", "place", "n", "digest"], [nodes]
    while not stages[-1].where("n > 1").isEmpty():
        blocks = stages[-1].select(names).groupBy("tree", F.shiftright("place", bits))
        stages.append(stored(blocks.applyInPandas(top, "tree long, place long, n long, digest string"), "merkle-tops"))
    return stages


def _levels(block: pd.DataFrame, block_levels: int) -> list[list[str]]:
    """The levels of one superblock, whose nodes are sorted by place."""
    return build_levels(block["digest"], min(block_levels, tree_height(int(block["n"].iat[0]))))


def _paths(nodes: DataFrame, tops: DataFrame, block_levels: int) -> DataFrame:
    """Give each node its siblings up to the root, given those of the top node of its superblock."""

    def join(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, outer = own.sort_values("place", ignore_index=True), above.iloc[0]
        levels = _levels(own, block_levels)
        own["path"] = [[*siblings(levels, i), *outer["path"]] for i in range(len(own))]
        return own[["tree", "place", "path"]].assign(subroot=outer["subroot"], root=outer["root"])

    return _with_tops(nodes.select("tree", "place", "n", "digest"), tops, block_levels).applyInPandas(
        join, "tree long, place long, path array<string>, subroot string, root string"
    )


def _with_tops(nodes: DataFrame, tops: DataFrame, block_levels: int) -> PandasCogroupedOps:
    """Superblocks of nodes together with what is known of their top nodes."""
    blocks = nodes.groupBy("tree", F.shiftright("place", RUN_BITS * block_levels).alias("block"))
    return blocks.cogroup(tops.groupBy("tree", F.col("place").alias("block")))


def merkle_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    received: Mapping[str, str] | None = None,
    tree_col: str = "lang",
    id_col: str = "doc_id",
    block_levels: int = 4,
) -> DataFrame:
    """Digest every document, and check the documents as received against the root.

    ``received`` names, for any of ``columns``, the column with the value that
    arrived; where none is named, both are the same.  Returns for each document
    ``leaf``, ``subroot`` (of its tree), ``root``, ``proof_sha256`` (digest of all
    siblings on the way to the root), ``folded_root`` (from the received document
    and those siblings) and ``verified`` (whether that is the root).

    Trees stand in the order of ``tree_col``, null first, and documents in that
    of ``id_col``, null first; of equal ids the smaller digest comes first.
    Repeated rows are leaves of their own.  Null values differ from empty ones.
    An empty table gives no rows.
    """
    arrived = [(received or {}).get(x, x) for x in columns]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("key"),
        F.col(id_col).alias("id"),
        leaf_digest(columns).alias("digest"),
        leaf_digest(arrived).alias("arrived"),
    )
    leaves = numbered(leaves, ["key", "id", "digest"])
    trees = leaves.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("#number").alias("first"))
    trees = stored(numbered(trees, ["key"], "tree"), "merkle-trees")
    leaves = lookup_join(leaves, trees, ["key"], salt_by=["#number"]).select(
        F.col("tree").cast("long"), (F.col("#number") - F.col("first")).alias("place"), "n", "digest", "arrived",
        F.col("id").cast("string").alias("id"),
    )

    stages = _climb(leaves, block_levels)
    zero, n_trees = F.lit(0).cast("long"), F.lit(trees.count()).cast("long")
    subroots = stages[-1].select("tree", F.col("digest").alias("subroot"))
    upper = _climb(subroots.select(zero.alias("tree"), F.col("tree").alias("place"), n_trees.alias("n"), F.col("subroot").alias("digest")), block_levels)
    nothing = F.array().cast("array<string>")
    above = upper[-1].select("tree", "place", nothing.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _paths(nodes, above, block_levels)
    above = above.select(F.col("place").alias("tree"), "path", "root").join(subroots, "tree")
    above = stored(above.select("tree", zero.alias("place"), "path", "subroot", "root"), "merkle-paths")
    for nodes in reversed(stages[1:-1]):
        above = stored(_paths(nodes, above, block_levels), "merkle-paths")

    def prove(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, outer = own.sort_values("place", ignore_index=True), above.iloc[0]
        levels, rows = _levels(own, block_levels), []
        for place, (digest, got) in enumerate(zip(own["digest"], own["arrived"])):
            path = [*siblings(levels, place), *outer["path"]]
            rows.append((digest, outer["subroot"], outer["root"], _digest(path), fold(got, path)))
        return pd.concat([own[["id"]], pd.DataFrame(rows, columns=["leaf", "subroot", "root", "proof_sha256", "folded_root"])], axis=1)

    proved = _with_tops(leaves, above, block_levels).applyInPandas(
        prove, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    same = (F.col("folded_root") == F.col("root")).alias("verified")
    return proved.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *proved.columns[1:], same)

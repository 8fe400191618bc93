"""A Merkle manifest of a dataset: one root digest that any single row can be checked against.

Each row is a leaf. The leaves of a source, in the order of their ids, form a
tree in which 16 neighbours share a parent; the sources' roots form the top
tree. A digest is the SHA-256 of the digests below it, as hexadecimal text.

Proofs are made for whole blocks of leaves at once. A block works out which
digests it can't derive from its own leaves, fetches each of them once, hashes
what lies in between once, and then writes out the proof of every leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizregister.llm.storage import materialise

#: Children of a node, and leaves of a block.
FAN = 16
BLOCK = 4096
#: The number of the tree that holds the sources' roots.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, level int, position long, digest string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes and its value, or "-" for null."""
    def part(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)).cast("binary"), 256)


def number(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's ``position``, from 0, in its group, without gathering a group in one task.

    Rows are sorted into ranges, numbered within them, and moved on by the
    rows that their group has in the ranges before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = materialise(rows.repartitionByRange(parts, group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_range"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy("_part", group).orderBy(*order))
    return (cut.withColumn("_place", inside)
            .join(starts, (F.col("_part") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("position", F.col("_start") + F.col("_place") - 1)
            .drop("_part", "_place", "_range", "_group", "_start"))


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes, leaves included, of trees given by ``tree, size, position, digest``.

    ``size`` is the number of leaves of the tree. Level by level, FAN neighbours
    become one node until a tree has one left. The frame has columns ``tree,
    level, position, digest``; each level above the leaves is a table.
    """
    nodes, largest = leaves, leaves.agg(F.max("size")).first()[0] or 0
    levels = [nodes.select("tree", F.lit(0).alias("level"), "position", "digest")]
    while largest > 1:
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        joined = F.array_join(F.transform(children, lambda child: child["digest"]), "")
        nodes = materialise(
            nodes.where("size > 1").groupBy("tree", F.ceil(F.col("size") / FAN).alias("size"),
                                            F.floor(F.col("position") / FAN).alias("parent"))
            .agg(F.sha2(joined.cast("binary"), 256).alias("digest")).withColumnRenamed("parent", "position"), "nodes")
        levels.append(nodes.select("tree", F.lit(len(levels)).alias("level"), "position", "digest"))
        largest = -(-largest // FAN)
    return reduce(DataFrame.union, levels)


def missing_nodes(known: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the positions that proofs of the ``known`` leaves need beyond what these derive.

    ``size`` is the number of leaves of the tree.
    """
    level = 0
    while size > 1:
        runs = np.unique(known // FAN)
        members = (runs[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, np.setdiff1d(members[members < size], known)
        known, size, level = runs, -(-size // FAN), level + 1


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(digests: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict], str]:
    """Derive the nodes above some leaves of a tree of ``size`` leaves.

    ``digests`` holds the leaves by position, ``fetched`` the missing nodes by
    level and position. Returns, for each level, what stands before and after
    each node in its run of siblings, and the tree's root.
    """
    levels, level = [], 0
    while size > 1:
        around, parents = {}, {}
        for run in {position // FAN for position in digests}:
            members = range(run * FAN, min((run + 1) * FAN, size))
            row = [digests.get(m) or fetched[level, m] for m in members]
            whole = "".join(row)
            parents[run] = digest_of(whole)
            for i, m in enumerate(members):
                around[m] = whole[:i * 64], whole[i * 64 + 64:]
        levels.append(around)
        digests, size, level = parents, -(-size // FAN), level + 1
    return levels, next(iter(digests.values()))


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that a digest leads to with the siblings on its path."""
    for before, after in path:
        digest = digest_of(before + digest + after)
    return digest


def _missing(leaves: pa.Table) -> pa.Table:
    """The nodes that a block of one source must fetch."""
    tree, block, size, sources = (leaves[c][0].as_py() for c in ("tree", "block", "size", "sources"))
    wanted = [(t, level, position)
              for t, known, n in ((tree, leaves["position"].to_numpy(), size), (TOP, np.array([tree]), sources))
              for level, positions in missing_nodes(known, n) for position in positions.tolist()]
    return pa.table({"for_tree": pa.array([tree] * len(wanted), pa.int64()),
                     "block": pa.array([block] * len(wanted), pa.int64()),
                     "tree": pa.array([t for t, _, _ in wanted], pa.int64()),
                     "level": pa.array([level for _, level, _ in wanted], pa.int32()),
                     "position": pa.array([p for _, _, p in wanted], pa.int64())})


def _proofs(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """The proof of every leaf of a block, and the root that the received row leads to."""
    tree, size, sources = (leaves[c][0].as_py() for c in ("tree", "size", "sources"))
    own, top = {}, {}
    for t, level, position, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "level", "position", "digest"))):
        (top if t == TOP else own)[level, position] = digest
    positions, digests = leaves["position"].to_pylist(), leaves["leaf"].to_pylist()
    levels, subroot = climb(dict(zip(positions, digests)), size, own)
    upper, root = climb({tree: subroot}, sources, top)
    above = [around[tree // FAN ** level] for level, around in enumerate(upper)]
    proofs, folded = [], []
    for position, received in zip(positions, leaves["received"].to_pylist()):
        path = [around[position // FAN ** level] for level, around in enumerate(levels)] + above
        proofs.append("".join(before + after for before, after in path))
        folded.append(fold(received, path))
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["leaf"],
        "subroot": pa.array([subroot] * len(positions), pa.string()),
        "root": pa.array([root] * len(positions), pa.string()),
        "proof": pa.array(proofs, pa.large_string()).cast(pa.string()),
        "proof_sha256": pa.array([digest_of(proof) for proof in proofs], pa.string()),
        "folded_root": pa.array(folded, pa.string()),
        "verified": pa.array([f == root for f in folded], pa.bool_())})


def verify_rows(docs: DataFrame, received: str = "text", block: int = BLOCK, with_proof: bool = False) -> DataFrame:
    """Certify every row of ``docs`` and check what was received of it against the root.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; the column that
    ``received`` names holds the text as it reached a consumer. Returns for each
    row its ``leaf``, its source's ``subroot``, the dataset's ``root``, the
    digest of its proof, the ``folded_root`` that the received row and the proof
    lead to, and whether that is the root (``verified``). ``with_proof`` adds
    the ``proof`` itself: the siblings' digests from the leaf upwards, left to right.

    Every column may be null. Null sources come first, as one source, and null
    ids first in their source. Rows with the same id stand in the order of
    their digests. Without rows the result is empty. Other columns are ignored.
    """
    rest = [F.col(c) for c in FIELDS[:-1]]
    leaves = docs.select("doc_id", "source", row_digest(*rest, F.col("text")).alias("leaf"),
                         row_digest(*rest, F.col(received)).alias("received"))
    leaves = materialise(number(leaves, "source", "doc_id", "leaf"), "leaves")
    sources = leaves.groupBy("source").agg(F.count("*").alias("size")).withColumn("_all", F.lit(0))
    sources = materialise(number(sources, "_all", "source").select(
        F.col("source").alias("_source"), "size", F.col("position").alias("tree")), "sources")
    count = sources.count()
    leaves = materialise(leaves.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "size", F.lit(count).cast("long").alias("sources"), "position",
        F.floor(F.col("position") / block).alias("block"), "doc_id", "leaf", "received"), "leaves")

    nodes = tree_nodes(leaves.select("tree", "size", "position", F.col("leaf").alias("digest")))
    last = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    top = tree_nodes(materialise(last.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).alias("size"),
                                             F.col("tree").alias("position"), "digest"), "subroots"))
    key = ["tree", "level", "position"]
    wanted = leaves.groupBy("tree", "block").applyInArrow(
        _missing, "for_tree long, block long, tree long, level int, position long")
    fetched = wanted.join(nodes.union(top), key).select("for_tree", "block", *key, "digest")
    kept = ["doc_id", "leaf", "subroot", "root", *["proof"] * with_proof, "proof_sha256", "folded_root", "verified"]
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
              + "proof string, " * with_proof + "proof_sha256 string, folded_root string, verified boolean")
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInArrow(
        lambda a, b: _proofs(a, b).select(kept), schema)

"""A Merkle manifest of a dataset: one root that stands for every row, and a witness per row.

Rows are leaves, in order, of one tree per source; the trees' roots are leaves of a last
tree. Each run of three neighbours is hashed to their parent. A task appends the leaves of
an aligned block one by one: each completed run gives its members' witnesses their next
siblings. A block's root is then a leaf appended to the tree above, so no task holds more
than a block. A row's witness is enough to recompute the root from the row alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.llm.scratch import stage

ARITY = 3
LEVELS = 7  # of a block: a task appends 2,187 nodes at a time
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<left:binary,right:binary>>"


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row: each value after its length in bytes, a dash for null."""
    values = [F.col(f"`{name}`").cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, tree: str = "source", key: str = "doc_id",
             levels: int = LEVELS) -> DataFrame:
    """One row per document: ``key``, its ``leaf``, its source's ``subroot``, the ``root``, its ``witness``.

    The witness lists, level by level, the digests left and right of the row's ancestors.
    Leaves ascend by key within a source and by digest among equal keys; nulls come first,
    and documents without a source form a tree of their own. Columns that are not named
    don't count, and a table without rows has no root. ``levels`` sets how many nodes a
    task appends at a time, not the result.
    """
    leaves = docs.select(F.coalesce(F.concat(F.lit(":"), tree), F.lit("")).alias("tree"), F.col(key).alias("id"),
                         F.unhex(row_digest(columns)).alias("node"))
    blocks = _blocks(_placed(leaves), levels)
    above = stage(_above(blocks, levels), "manifest-blocks")
    sources = _blocks(_placed(above.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("node"))), levels)
    last = _leaves(sources, _above(sources, levels), levels).select(F.col("id").alias("tree"), F.col("witness").alias("on"), F.col("root").alias("top"))
    above = above.join(last, "tree").select("tree", "block", F.concat("witness", "on").alias("witness"), F.col("root").alias("subroot"), F.col("top").alias("root"))
    out = _leaves(blocks, above, levels)
    return out.select(F.col("id").alias(key), *[F.lower(F.hex(c)).alias(a) for c, a in (("node", "leaf"), ("subroot", "subroot"), ("root", "root"))], "witness")


def siblings_digest(witness: str = "witness") -> Column:
    """One digest of all siblings in a witness, from left to right and from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda at: F.lower(F.hex(F.concat(at.left, at.right)))), ""), 256)


def folded_root(leaf: str | Column, witness: str = "witness") -> Column:
    """The root that a leaf and the siblings of its witness give; null without a leaf."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, at: F.sha2(F.concat(F.lower(F.hex(at.left)), node, F.lower(F.hex(at.right))), 256))


def verify(book: DataFrame, docs: DataFrame, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id") -> DataFrame:
    """The manifest with ``folded_root``, computed from the rows as they are now, and ``verified``.

    A row that is gone has no folded root and isn't verified. Keys are expected to be
    unique; of several rows with a key the one of the smallest digest counts.
    """
    now = docs.groupBy(F.col(key).alias("_key")).agg(F.min(row_digest(columns)).alias("_now"))
    found = book.join(now, book[key].eqNullSafe(now["_key"]), "left").withColumn("folded_root", folded_root("_now"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_key", "_now")


def _placed(nodes: DataFrame) -> DataFrame:
    """Each node's place in its tree and the tree's size.

    Rows are sorted over all tasks and numbered within each; what lies in earlier tasks is
    then added, so that no task sees a whole tree.
    """
    order = ["tree", "id", "node"]
    rows = stage(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).select("tree", "size", (F.col("row") + F.col("shift")).alias("place"), "node", "id")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes of each aligned block, in order, as one row."""
    block = F.floor(F.col("place") / ARITY ** levels).alias("block")
    return stage(nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("place", "node", "id"))).alias("nodes")),
                 "manifest-blocks")


def _above(blocks: DataFrame, levels: int) -> DataFrame:
    """For each block, the root of its tree and the witness of the block's own root."""
    schema = "tree string, size long, place long, node binary, id string"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [append_all(own.values.field("node").to_pylist(), height(size, levels))[0]
                     for own, size in zip(batch.column("nodes"), batch.column("size").to_pylist())]
            yield pa.record_batch({"tree": batch.column("tree").cast(pa.string()), "size": pa.array([-(-n.as_py() // ARITY ** levels) for n in batch.column("size")], pa.int64()),
                                   "place": batch.column("block"), "node": pa.array(roots, pa.binary()), "id": pa.nulls(len(batch), pa.string())})

    roots = stage(blocks.mapInArrow(add, schema), "manifest-roots")
    if roots.where("size > 1").isEmpty():
        return roots.select("tree", F.col("place").alias("block"), F.array().cast(WITNESS).alias("witness"), F.col("node").alias("root"))
    upper = _blocks(roots, levels)
    return _leaves(upper, _above(upper, levels), levels).select("tree", F.col("place").alias("block"), "witness", "root")


def _leaves(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The nodes of all blocks, each with its whole witness and the other columns of ``above``."""
    joined = blocks.join(above, ["tree", "block"])
    passed = [c for c in above.columns if c not in ("tree", "block", "witness")]
    shape = joined.select("tree", F.inline("nodes"), "witness", *passed).schema
    names = shape.fieldNames()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.select(["size", "witness"]).to_pylist()):
                nodes = batch.column("nodes")[k].values
                _, own = append_all(nodes.field("node").to_pylist(), height(row["size"], levels))
                beyond = [(at["left"], at["right"]) for at in row["witness"]]
                columns = {name: nodes.field(name) for name in ("place", "node", "id")}
                columns |= {name: batch.column(name).take(np.full(len(nodes), k)) for name in ("tree", *passed)}
                columns["witness"] = _as_column([at + beyond for at in own])
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)

    return joined.mapInArrow(add, shape)


def _as_column(witnesses: list[list[tuple[bytes, bytes]]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, witnesses)], dtype=np.int32)
    sides = [pa.array([at[side] for own in witnesses for at in own], pa.binary()) for side in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, ["left", "right"]))


def height(size: int, most: int = LEVELS) -> int:
    """Levels that a block adds to a tree of ``size`` leaves: ``most``, unless the tree ends earlier."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def append_all(nodes: list[bytes], levels: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """Append nodes one after another; the subtree's root, and for each node its siblings by level.

    A run is complete with its third member, or at the end; then all leaves below it learn
    what stands beside them.
    """
    witnesses: list[list[tuple[bytes, bytes]]] = [[] for _ in nodes]
    runs: list[list[tuple[bytes, int]]] = [[] for _ in range(levels + 1)]  # digests, and the first leaf below each

    def complete(level: int, end: int) -> None:
        digests = [digest for digest, _ in runs[level]]
        edges = [first for _, first in runs[level]] + [end]
        for k in range(len(digests)):
            beside = (b"".join(digests[:k]), b"".join(digests[k + 1:]))
            for leaf in range(edges[k], edges[k + 1]):
                witnesses[leaf].append(beside)
        parent = hashlib.sha256(b"".join(digests).hex().encode()).digest()
        runs[level + 1].append((parent, edges[0]))
        runs[level].clear()

    for k, node in enumerate(nodes):
        runs[0].append((node, k))
        for level in range(levels):
            if len(runs[level]) < ARITY:
                break
            complete(level, k + 1)
    for level in range(levels):
        if runs[level]:
            complete(level, len(nodes))
    return runs[levels][0][0], witnesses

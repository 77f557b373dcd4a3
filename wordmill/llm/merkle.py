"""Merkle tree over a dataset, with proofs for single rows.

Rows are leaves.  The leaves of a *group* (all rows of a language, say) form a
tree in which every two consecutive nodes of a level, or a last one alone, are
hashed into a node of the next; the roots of all groups, in order of their
names, form a tree again.  Whoever knows the root can check a row against its
*path*: the siblings on the way up.

The tree is kept as an append log in postorder.  Leaves are numbered within
their group, and each builder takes the leaves of one aligned block of
``2**tier``.  It writes a node as soon as the node is complete, so a node's
place in the log follows from its level and number alone (``place``), and
siblings are read from their places without any search or stored links.  Roots
of blocks are the leaves of the next *tier*, which is that many times smaller.

A builder holds one block at most, whatever the size of a group, and proofs
above a block are shared by its rows.  Rows with equal keys are ordered by
digest; nulls come first and form a group of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.workers import prepare_workers
from wordmill.session import materialize

TIER = 12  # levels that one builder hashes
LEFT, RIGHT, ALONE = b"L", b"R", b"-"
STEP_BYTES = 33  # of a path: where the sibling stands, and its digest


def leaf_digest(*fields: Column) -> Column:
    """Hex digest of a row: every field as its byte count, a colon and the text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(*digests: bytes) -> bytes:
    """Digest of the hex forms of one or two digests."""
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def height(n: int) -> int:
    """Levels above the leaves of a tree of ``n`` leaves."""
    return max(n - 1, 0).bit_length()


def place(level: int, number: int, n: int) -> int:
    """Where a node stands in the postorder log of ``n`` leaves.

    Before leaf ``j`` come the ``2 j - ones(j)`` nodes that are complete by then,
    and a node follows its last leaf by as many places as it has levels.  Nodes
    that lack leaves are complete only at the end and come last, from below.
    """
    last = ((number + 1) << level) - 1
    if last < n:
        return 2 * last - last.bit_count() + level
    return 2 * n - n.bit_count() + level - (n & -n).bit_length()


def append_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over ``leaves`` up to ``levels``, in the order of their completion."""
    log, open_nodes = [], []  # open_nodes: (level, digest) of complete nodes without a parent
    for leaf in leaves:
        level, node = 0, leaf
        log.append(node)
        while open_nodes and open_nodes[-1][0] == level and level < levels:
            level, node = level + 1, joined(open_nodes.pop()[1], node)
            log.append(node)
        open_nodes.append((level, node))
    level, node = open_nodes.pop()
    while level < levels:
        beside = open_nodes and open_nodes[-1][0] == level
        level, node = level + 1, joined(open_nodes.pop()[1], node) if beside else joined(node)
        log.append(node)
    return log


def path(log: bytes, number: int, n: int, levels: int) -> bytes:
    """The steps from leaf ``number`` to the top of a block's log."""
    steps = []
    for level in range(levels):
        sibling = number ^ 1
        if sibling << level < n:
            at = 32 * place(level, sibling, n)
            steps.append((LEFT if number & 1 else RIGHT) + log[at:at + 32])
        else:
            steps.append(ALONE + bytes(32))
        number >>= 1
    return b"".join(steps)


def folded(leaf: bytes, steps: bytes) -> bytes:
    """The root to which a leaf and its path lead."""
    for i in range(0, len(steps), STEP_BYTES):
        side, sibling = steps[i:i + 1], steps[i + 1:i + STEP_BYTES]
        leaf = joined(leaf) if side == ALONE else joined(sibling, leaf) if side == LEFT else joined(leaf, sibling)
    return leaf


def siblings_digest(steps: bytes) -> str:
    """Hex digest of all siblings on a path, from the leaf up."""
    found = [steps[i + 1:i + STEP_BYTES] for i in range(0, len(steps), STEP_BYTES) if steps[i:i + 1] != ALONE]
    return joined(*found).hex()


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``number`` within ``tree`` and the tree's size ``n``; no task sees a whole tree.

    Rows are sorted across ranges, written, and shifted by what the lower ranges
    hold of their tree.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    written = materialize(ranged.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    written = written.withColumn("range", F.shiftright("at", 33))
    pieces = written.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select(F.col("tree").alias("t"), F.col("range").alias("r"), "first", before.alias("before"), F.sum("size").over(whole).alias("n"))
    return written.join(pieces, written["tree"].eqNullSafe(pieces["t"]) & (written["range"] == pieces["r"])).withColumn(
        "number", F.col("at") - F.col("first") + F.col("before")).drop("at", "range", "t", "r", "first", "before")


def _built(tier: int):
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        log = append_log(table["digest"].to_pylist(), min(tier, height(table["n"][0].as_py())))
        return pa.table({"tree": table["tree"].slice(0, 1), "block": table["block"].slice(0, 1), "n": table["n"].slice(0, 1),
                         "size": pa.array([len(table)], pa.int32()), "log": pa.array([b"".join(log)], pa.binary()),
                         "top": pa.array([log[-1]], pa.binary())})

    return build


LOG = "tree string, block long, n long, size int, log binary, top binary"


def _tiers(leaves: DataFrame, tier: int) -> list[DataFrame]:
    """The log of every tier, lowest first, one row per block."""
    logs, rows = [], leaves
    while True:
        blocks = rows.select("tree", "n", "number", "digest", F.shiftright("number", tier).alias("block"))
        logs.append(materialize(blocks.groupBy("tree", "block").applyInArrow(_built(tier), LOG), "merkle-log"))
        rows = logs[-1].where(F.col("n") > 1 << tier).select(
            "tree", F.ceil(F.col("n") / (1 << tier)).alias("n"), F.col("block").alias("number"), F.col("top").alias("digest"))
        if rows.isEmpty():
            return logs


def _roots(logs: list[DataFrame], tier: int) -> DataFrame:
    roots = [log.where(F.col("n") <= 1 << tier).select("tree", F.col("top").alias("digest")) for log in logs]
    return reduce(DataFrame.unionByName, roots)


PATHS = "tree string, number long, above binary, subroot binary"


def _paths(tier: int):
    def paths_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every leaf of every block, its path within the block followed by that of the block."""
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                levels, size = min(tier, height(block["n"])), block["size"]
                paths = [path(block["log"], leaf, size, levels) + block["above"] for leaf in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["tree"]] * size, pa.string()), pa.array([(block["block"] << tier) + leaf for leaf in range(size)], pa.int64()),
                     pa.array(paths, pa.binary()), pa.array([block["subroot"]] * size, pa.binary())], ["tree", "number", "above", "subroot"])

    return paths_of


def _continued(logs: list[DataFrame], above: DataFrame, tier: int) -> DataFrame:
    """The lowest tier's blocks, each with the path from its top to the root (``above``) and its tree's ``subroot``.

    The given ``above`` holds both for every tree.
    """
    given = above.select(F.col("tree").alias("t"), "above", "subroot")
    blocks = None
    for log in reversed(logs):
        single, several = log.where(F.col("n") <= 1 << tier), log.where(F.col("n") > 1 << tier)
        found = single.join(given, single["tree"].eqNullSafe(given["t"])).drop("t")
        if blocks is not None:
            upper = blocks.mapInArrow(_paths(tier), PATHS).select(F.col("tree").alias("t"), F.col("number").alias("b"), "above", "subroot")
            found = found.unionByName(several.join(upper, several["tree"].eqNullSafe(upper["t"]) & (several["block"] == upper["b"])).drop("t", "b"))
        blocks = found
    return blocks


def _proved(kept: list[str], tier: int):
    def proved(leaves: pa.Table, logs: pa.Table) -> pa.Table:
        block = logs.to_pylist()[0]
        levels, first = min(tier, height(block["n"])), block["block"] << tier
        paths = [path(block["log"], number - first, block["size"], levels) + block["above"] for number in leaves["number"].to_pylist()]
        return pa.table([*(leaves[c] for c in kept), leaves["digest"], pa.array([block["subroot"]] * len(paths), pa.binary()),
                         pa.array(paths, pa.binary())], [*kept, "digest", "subroot", "path"])

    return proved


def prove(rows: DataFrame, keep: list[str], group: str, order: str, digest: str, tier: int = TIER) -> DataFrame:
    """One row per row: the columns ``keep``, its ``leaf``, ``subroot`` and ``root`` (hex) and its ``path`` to the root.

    ``digest`` names the column of leaf digests (hex), ``group`` that of the
    trees and ``order`` the one by which leaves are ordered within them.  A task
    builds ``tier`` levels.
    """
    prepare_workers(rows.sparkSession)
    kept = [f"kept_{c}" for c in keep]
    leaves = _numbered(rows.select(*(F.col(c).alias(k) for c, k in zip(keep, kept)), F.col(group).cast("string").alias("tree"),
                                   F.col(order).alias("key"), F.unhex(digest).alias("digest")), "key", "digest")
    tiers = _tiers(leaves, tier)
    subroots = _numbered(_roots(tiers, tier).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    top = _tiers(subroots, tier)
    roots = _roots(top, tier)
    root = roots.first()
    start = roots.select("tree", F.lit(b"").alias("above"), F.lit(b"").alias("subroot"))
    upper = _continued(top, start, tier).mapInArrow(_paths(tier), PATHS).select("number", "above")
    above = subroots.join(upper, "number").select(F.col("name").alias("tree"), "above", F.col("digest").alias("subroot"))

    held = leaves.withColumn("block", F.shiftright("number", tier))
    types = {f.name: f.dataType.simpleString() for f in held.schema}
    schema = ", ".join([*(f"{k} {types[k]}" for k in kept), "digest binary, subroot binary, path binary"])
    proofs = held.groupBy("tree", "block").cogroup(_continued(tiers, above, tier).groupBy("tree", "block")).applyInArrow(_proved(kept, tier), schema)
    return proofs.select(*(F.col(k).alias(c) for c, k in zip(keep, kept)), F.lower(F.hex("digest")).alias("leaf"),
                         F.lower(F.hex("subroot")).alias("subroot"), F.lit(root and root.digest.hex()).alias("root"), "path")


def folded_root(leaf: str, path: str) -> Column:
    """Hex root to which a column of leaf digests and one of paths lead; equal to the known root if the row is unchanged."""
    @F.arrow_udf("string")
    def fold(leaves: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([folded(bytes.fromhex(x), steps).hex() for x, steps in zip(leaves.to_pylist(), paths.to_pylist())], pa.string())

    return fold(leaf, path)


def path_digest(path: str) -> Column:
    """Hex digest of the siblings on each path, from the leaf up."""
    @F.arrow_udf("string")
    def digest(paths: pa.Array) -> pa.Array:
        return pa.array([siblings_digest(steps) for steps in paths.to_pylist()], pa.string())

    return digest(path)

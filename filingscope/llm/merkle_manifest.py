"""A hash tree over the rows of a dataset, with a proof for every row.

Each group of rows has its own tree, and the roots of all groups form one more.
Rows are dealt into runs of neighbouring leaves.  A run is hashed in one task,
and only its top node goes on to the next tier, so no task sees a whole tree.

Proofs are made for all leaves of a run together.  The run names the nodes that
its leaves need but cannot yield themselves, each once.  These are fetched in
one join, the nodes between are derived once for all leaves, and only then is
the proof of each leaf written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.llm.components import saved

_NODE = "tree string, level int, place long, nodes long, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order: ``-`` for null, else the number of UTF-8 bytes, a colon and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def missing_nodes(first: int, last: int, nodes: int, fanout: int) -> Iterator[tuple[int, int]]:
    """Level and place of the nodes that the leaves ``first`` to ``last`` need for the root but cannot yield."""
    level = 0
    while nodes > 1:
        start, end = first - first % fanout, min(last - last % fanout + fanout, nodes)
        yield from ((level, place) for place in (*range(start, first), *range(last + 1, end)))
        first, last, nodes, level = start // fanout, last // fanout, -(-nodes // fanout), level + 1


def _levels(digests: list[str], nodes: int, fanout: int, most: int) -> list[list[str]]:
    """The digests of a run of leaves and of up to ``most`` levels above it; ``nodes`` is the size of the whole level."""
    levels = [digests]
    while nodes > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)])
        nodes = -(-nodes // fanout)
    return levels


def _runs(table: pa.Table) -> Iterator[pa.Table]:
    """The rows of each run in order."""
    table = table.sort_by([(c, "ascending") for c in ("tree", "run", "place")])
    tree, run = table.column("tree").combine_chunks().dictionary_encode().indices.to_numpy(), table.column("run").to_numpy()
    cuts = np.flatnonzero((np.diff(tree) != 0) | (np.diff(run) != 0)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(table)]):
        yield table.slice(begin, end - begin)


def _dealt(leaves: DataFrame, size: int) -> DataFrame:
    """``leaves`` with their ``run`` of ``size`` neighbours and the ``task`` that hashes it; small trees share tasks."""
    tasks = F.lit(leaves.count() // size + 1)
    run = F.floor(F.col("place") / size)
    return leaves.withColumn("run", run).withColumn("task", F.pmod(F.xxhash64("tree", "run"), tasks))


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their tree and its number of leaves, ``nodes``."""
    spread = saved(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaf-order")
    parts = Window.partitionBy("tree").orderBy("part")
    counts = spread.groupBy("tree", "part").agg(F.count("*").alias("n"))
    counts = counts.select("tree", "part", (F.sum("n").over(parts) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy("tree")).alias("nodes"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return spread.withColumn("within", within).join(counts, ["tree", "part"]).withColumn("place", F.col("earlier") + F.col("within")).drop("part", "within", "earlier")


def _tree_nodes(leaves: DataFrame, fanout: int, most: int, every: bool) -> DataFrame:
    """Nodes above ``leaves`` (``tree, place, nodes, digest``); unless ``every``, those below the first runs' tops are left out."""

    def grow(base: int, whole: bool):
        def run(table: pa.Table) -> pa.Table:
            rows = []
            for part in _runs(table):
                tree, place, nodes = (part.column(c)[0].as_py() for c in ("tree", "place", "nodes"))
                levels = _levels(part.column("digest").to_pylist(), nodes, fanout, most)
                for level, digests in enumerate(levels):
                    if level == len(levels) - 1 or (whole and level):
                        start, count = place // fanout**level, -(-nodes // fanout**level)
                        rows += [(tree, base + level, start + i, count, d) for i, d in enumerate(digests)]
            return pa.table(dict(zip(("tree", "level", "place", "nodes", "digest"), zip(*rows))), pa.schema([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())]))

        return run

    size, tier, base = leaves.agg(F.max("nodes")).first()[0] or 0, leaves, 0
    found = None
    while True:
        grown = saved(_dealt(tier, fanout**most).groupBy("task").applyInArrow(grow(base, every or base > 0), _NODE), "tree-nodes")
        found = grown if found is None else found.union(grown)
        size, base = -(-size // fanout**most), base + most
        if size <= 1:
            return found
        tier = grown.where((F.col("level") == base) & (F.col("nodes") > 1)).drop("level")


def prove_leaves(leaves: DataFrame, keep: Sequence[str], fanout: int = 3, levels: int = 7) -> DataFrame:
    """The columns ``keep`` of each row with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaves`` has a ``leaf`` digest for each row and the name of its ``tree``.
    Within a tree, leaves stand in the order of the columns ``keep``, nulls first.
    Every ``fanout`` neighbours are hashed together, level by level, until one
    node remains, the subroot.  The subroots, in order of tree name with null
    first, lead to the root in the same way.  A proof lists for each level the
    digests ``before`` and ``after`` the own node among those hashed with it.

    Tasks hash ``fanout ** levels`` neighbouring leaves together.  Rows equal in
    ``keep`` follow their digests.  Other columns are ignored.  An empty table gives an empty table.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit("-"))  # sorts as the name does, null first
    rows = leaves.select(tree.alias("tree"), F.struct(*keep).alias("kept"), F.col("leaf").alias("digest"))
    rows = saved(_numbered(rows, "kept", "digest"), "leaves")
    nodes = _tree_nodes(rows.drop("kept"), fanout, levels, every=False)
    tops = nodes.where("nodes = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = saved(_numbered(tops, "name"), "subroots")
    above = _tree_nodes(tops.drop("name"), fanout, levels, every=True)
    nodes = nodes.union(above).union(tops.select("tree", F.lit(0).alias("level"), "place", "nodes", "digest"))

    dealt = _dealt(rows, fanout**levels)
    runs = dealt.groupBy("task", "tree", "run").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("nodes").alias("nodes"))
    runs = runs.join(tops.select(F.col("name").alias("tree"), F.col("place").alias("top"), F.col("nodes").alias("tops")), "tree")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = set()
            for r in batch.to_pylist():
                own = ((r["task"], r["tree"], *node) for node in missing_nodes(r["first"], r["last"], r["nodes"], fanout))
                asked.update(own, ((r["task"], "", *node) for node in missing_nodes(r["top"], r["top"], r["tops"], fanout)))
            columns = list(zip(*asked)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64()))], ["task", "tree", "level", "place"])

    asked = runs.mapInArrow(ask, "task long, tree string, level int, place long").distinct()
    fetched = asked.join(nodes.drop("nodes"), ["tree", "level", "place"])
    tree_places = runs.select("task", "tree", F.lit(-1).alias("level"), F.col("top").alias("place"), F.col("tops").cast("string").alias("digest")).distinct()
    fetched = fetched.select("task", "tree", "level", "place", "digest").union(tree_places)
    schema = T.StructType([rows.schema["kept"]])
    for name in ("leaf", "subroot", "root"):
        schema = schema.add(name, "string")
    schema = schema.add("proof", T.ArrayType(T.StructType().add("before", "string").add("after", "string")))
    proven = dealt.groupBy("task").cogroup(fetched.groupBy("task")).applyInArrow(_expand(fanout, levels), schema)
    return proven.select("kept.*", "leaf", "subroot", "root", "proof")


def _expand(fanout: int, most: int):
    """A function that writes out the proofs of a task's leaves from the nodes fetched for them."""

    def climb(known: dict, tree: str, level: int, place: int, nodes: int, node: str) -> tuple[list[tuple[str, str]], str]:
        """Proof steps from a node to the root of its tree, and that root."""
        steps = []
        while nodes > 1:
            start, end = place - place % fanout, min(place - place % fanout + fanout, nodes)
            before, after = ("".join(known[tree, level, i] for i in part) for part in (range(start, place), range(place + 1, end)))
            steps.append((before, after))
            node = digest(before + node + after)
            place, nodes, level = place // fanout, -(-nodes // fanout), level + 1
        return steps, node

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        known = {(r["tree"], r["level"], r["place"]): r["digest"] for r in fetched.to_pylist() if r["level"] >= 0}
        tops = {r["tree"]: (r["place"], int(r["digest"])) for r in fetched.to_pylist() if r["level"] < 0}
        out = []
        for part in _runs(leaves):
            tree, place, nodes = (part.column(c)[0].as_py() for c in ("tree", "place", "nodes"))
            levels = _levels(part.column("digest").to_pylist(), nodes, fanout, most)
            height = len(levels) - 1
            own, subroot = climb(known, tree, height, place // fanout**height, -(-nodes // fanout**height), levels[-1][0])
            top, root = climb(known, "", 0, *tops[tree], subroot)

            # the steps of all nodes in a row; each leaf then picks one of every level
            steps, picks = [], []
            for level, digests in enumerate(levels[:-1]):
                picks.append(len(steps) + np.arange(len(part)) // fanout**level)
                for i in range(len(digests)):
                    start = i - i % fanout
                    steps.append(("".join(digests[start:i]), "".join(digests[i + 1 : start + fanout])))
            for step in own + top:
                picks.append(np.full(len(part), len(steps)))
                steps.append(step)
            chosen = pa.array(np.stack(picks, axis=1).ravel() if picks else np.empty(0, np.int64))
            pool = [pa.array([s[side] for s in steps], pa.string()).take(chosen) for side in (0, 1)]
            offsets = pa.array(np.arange(len(part) + 1) * len(picks), pa.int32())
            proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(pool, ["before", "after"]))
            same = [pa.array([x] * len(part)) for x in (subroot, root)]
            out.append(pa.table([part.column("kept"), part.column("digest"), *same, proof], ["kept", "leaf", "subroot", "root", "proof"]))
        return pa.concat_tables(out)

    return expand

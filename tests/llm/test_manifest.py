"""Proofs against trees hashed by hand, with runs so small that they form several tiers."""

import hashlib

import pytest
from pyspark.sql import functions as F

from filingscope.llm.merkle_manifest import folded, missing_nodes, prove_leaves, row_digest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(level, fanout):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + fanout])) for i in range(0, len(levels[-1]), fanout)])
    return levels


def _steps(levels, place, fanout):
    for level in levels[:-1]:
        start = place - place % fanout
        yield "".join(level[start:place]), "".join(level[place + 1 : start + fanout])
        place //= fanout


@pytest.mark.parametrize("fanout,levels", [(3, 1), (2, 2), (3, 9)])
def test_proofs_of_every_row(spark, fanout, levels):
    sizes = {None: 1, "": 2, "a": 40, "B": 3, "ä": 28}
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    rows = [(name, i, _hash(f"{name} {i}")) for name in names for i in range(sizes[name])]
    leaves = spark.createDataFrame(rows, "tree string, place int, leaf string").repartition(5)
    found = prove_leaves(leaves.withColumnRenamed("place", "digest"), ["digest"], fanout, levels)  # a name that is also used within
    found = {r.leaf: r for r in found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()}
    trees = [_tree([leaf for name, _, leaf in rows if name == n], fanout) for n in names]
    top = _tree([tree[-1][0] for tree in trees], fanout)
    assert len(found) == len(rows)
    for name, i, leaf in rows:
        tree, r = trees[names.index(name)], found[leaf]
        assert (r.digest, r.subroot, r.root, r.again) == (i, tree[-1][0], top[-1][0], top[-1][0])
        assert [tuple(step) for step in r.proof] == [*_steps(tree, i, fanout), *_steps(top, names.index(name), fanout)]


def test_missing_nodes_are_the_least_that_yield_the_root():
    for nodes in (1, 2, 7, 27, 31):
        for first in range(nodes):
            for last in range(first, nodes):
                known, level, count = {(0, i) for i in range(first, last + 1)} | set(missing_nodes(first, last, nodes, 3)), 0, nodes
                assert len(known) == last - first + 1 + len(list(missing_nodes(first, last, nodes, 3)))
                while count > 1:
                    for run in range(-(-count // 3)):
                        members = {(level, i) for i in range(run * 3, min(run * 3 + 3, count))}
                        if members <= known:
                            assert (level + 1, run) not in known  # nothing is fetched that could be derived
                            known.add((level + 1, run))
                    level, count = level + 1, -(-count // 3)
                assert (level, 0) in known


def test_repeated_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, "y")], "tree string, id int, leaf string")
    found = prove_leaves(rows, ["id"]).collect()
    assert sorted((r.leaf, r.root) for r in found) == [(x, _hash("yxx")) for x in "xxy"]
    assert {(s.before, s.after) for r in found for s in r.proof} == {("", "xx"), ("y", "x"), ("yx", "")}
    assert prove_leaves(rows.limit(0), ["id"]).collect() == []


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(None, "-", "ä", 5)], "a string, b string, c string, d long")
    assert row.select(row_digest(*(F.col(c) for c in row.columns)).alias("d")).first().d == _hash("-1:-2:ä1:5")

"""Exact search for the largest inner products with KD-trees, one per shard of the vectors.

Trees split at the median of their widest dimension and keep tight bounding
boxes.  A search visits boxes in order of the highest score that they could
hold and stops below its k-th best so far.  Each query searches one shard
first; the k-th score found there limits the search of all others.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.components import saved

_SHARD_ROWS = 8_192
_QUERY_ROWS = 4_096
_LEAF_ROWS = 128
_LEAST = -(1 << 63)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A KD-tree as arrays: rows in leaf order, and per node its rows, children and box."""
    order, spans, children, low, high = np.arange(len(ids)), [(0, len(ids))], [], [], []
    for begin, end in spans:  # grows while it is read
        rows = vectors[order[begin:end]]
        low.append(rows.min(axis=0))
        high.append(rows.max(axis=0))
        if end - begin <= _LEAF_ROWS or not rows.shape[1] or (low[-1] == high[-1]).all():
            children.append(-1)
            continue
        middle = (end - begin) // 2
        widest = (high[-1] - low[-1]).argmax()
        order[begin:end] = order[begin:end][np.argpartition(rows[:, widest], middle)]
        children.append(len(spans))
        spans += [(begin, begin + middle), (begin + middle, end)]
    return {"ids": ids[order], "vectors": vectors[order], "spans": spans, "children": children, "low": np.array(low), "high": np.array(high)}


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Query, row and score of each query's k best rows that are not below its floor; ties to smaller ids."""
    bounds = np.maximum(queries, 0) @ tree["high"].T + np.minimum(queries, 0) @ tree["low"].T
    found = []
    for query_id, query, floor, bound in zip(query_ids.tolist(), queries, floors.tolist(), bounds):
        best: list[tuple[int, int]] = []
        boxes = [(-bound[0], 0)]
        while boxes and -boxes[0][0] >= floor:
            node = heapq.heappop(boxes)[1]
            child = tree["children"][node]
            if child >= 0:
                for x in (child, child + 1):
                    heapq.heappush(boxes, (-bound[x], x))
                continue
            begin, end = tree["spans"][node]
            scores, ids = tree["vectors"][begin:end] @ query, tree["ids"][begin:end]
            near = np.flatnonzero((scores >= floor) & (ids != query_id))
            if len(near):
                best = sorted({*best, *((-int(scores[i]), int(ids[i])) for i in near)})[:k]
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
        found += [(query_id, row, -score) for score, row in best]
    return found


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k rows of ``vectors`` with the largest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.  A row
    is no candidate for a query of its own id.  Ties go to smaller ids.  Rows
    with a null id or vector take no part; repeated ids count once.  Missing
    components of shorter vectors count as 0.  Scores must fit 64 bits.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector").dropDuplicates(["vec_id"])
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").dropDuplicates(["vec_id"])
    vectors, queries = saved(vectors, "vectors"), saved(queries, "queries")
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    count, width, size = vectors.union(queries).agg(F.count("*"), F.max(F.size("vector")), largest).first()
    shards, blocks = -(-count // _SHARD_ROWS) or 1, -(-queries.count() // _QUERY_ROWS) or 1
    width = width or 0
    kind = np.float64 if width * (size or 0) ** 2 < 1 << 53 else np.int64  # floats multiply faster and are exact up to there

    def matrix(column: pd.Series) -> np.ndarray:
        rows = np.zeros((len(column), width), kind)
        for i, vector in enumerate(column):
            rows[i, : len(vector)] = vector
        return rows

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(rows["vec_id"].to_numpy(), matrix(rows["vector"]))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "tree": [pickle.dumps(tree)]})

    def search(trees: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(trees) and len(asked):
            rows = search_tree(pickle.loads(trees["tree"].iloc[0]), asked["vec_id"].to_numpy(), matrix(asked["vector"]), asked["floor"].to_numpy(), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    trees = saved(placed.groupBy("shard").applyInPandas(grow, "shard int, tree binary"), "vector-trees")
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    home = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards)).cast("int")

    def searched(questions: DataFrame) -> DataFrame:
        return trees.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score long")

    first = saved(searched(asked.withColumn("shard", home).withColumn("floor", F.lit(_LEAST))), "first-shard")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = asked.join(floors, F.col("vec_id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("floor", F.lit(_LEAST)))
    rest = rest.withColumn("shard", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home))) if shards > 1 else rest.withColumn("shard", F.lit(0)).limit(0)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(searched(rest)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Approximate nearest neighbours by multiprobe hashing with random projections.

A table's hash functions cut the space into slots along random directions with
normally distributed (2-stable) components.  A vector's bucket is its slot in
every direction.  A query visits its own bucket and then those next to it, in
order of the estimated chance that a near vector fell there.  The candidates of
all tables are merged and ranked by their exact score.

How many buckets to visit is fitted: a fixed number of queries is answered
exactly, and enough buckets are visited to find the wished share of their
neighbours.  Every vector is indexed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.components import saved
from filingscope.llm.matrices import matrix

#: Queries answered exactly to fit the number of buckets to visit.
SAMPLE = 128
#: Vectors and queries that a task compares.
_ROWS, _QUERIES = 32_768, 8_192
#: Most buckets that a query visits in a table.
_PROBES = 4_096


def perturbations(functions: int, most: int) -> list[tuple[int, ...]]:
    """Sets of slot borders to cross, the likeliest first.

    Border 0 is the nearest of the ``2 * functions`` borders around a query.  Each
    set's chance follows from the expected squared distances to its borders.  No
    set crosses both borders of one slot.
    """
    m = functions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    cost += [1 - (m + 1 - j) / (m + 1) + (m + 1 - j) * (m + 2 - j) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    found, ahead = [()], [(cost[0], (0,))] if m else []
    while ahead and len(found) < most:
        total, borders = heapq.heappop(ahead)
        if not any(2 * m - 1 - b in borders for b in borders):
            found.append(borders)
        last = borders[-1]
        if last + 1 < 2 * m:
            heapq.heappush(ahead, (total + cost[last + 1], (*borders, last + 1)))
            heapq.heappush(ahead, (total + cost[last + 1] - cost[last], (*borders[:-1], last + 1)))
    return found


@dataclass
class Tables:
    """Random hash tables; ``directions`` has one row per dimension for each table."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    slot: float
    norm: float
    probes: np.ndarray
    coarse: int = 0

    @classmethod
    def draw(cls, tables: int, functions: int, width: int, slot: float, norm: float) -> "Tables":
        random = np.random.default_rng(tables * 1000 + functions)
        directions, shifts = random.normal(size=(tables, width + 1, functions)), random.uniform(0, 1, (tables, functions))
        sets = perturbations(functions, _PROBES)
        probes = np.full((len(sets), max(map(len, sets)) or 1), 2 * functions)
        for row, borders in zip(probes, sets):
            row[: len(borders)] = borders
        return cls(directions, shifts, random.integers(1, 1 << 62, functions) | 1, slot, norm, probes)

    def _places(self, table: int, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Where vectors lie along each direction, in slots."""
        directions = self.directions[table]
        return (vectors @ directions[:-1] + extra[:, None] * directions[-1]) / self.slot + self.shifts[table]

    def _factors(self, coarse: bool) -> np.ndarray:
        return np.where(np.arange(len(self.factors)) < self.coarse, self.factors, 0) if coarse else self.factors

    def buckets(self, table: int, vectors: np.ndarray, coarse: bool = False) -> np.ndarray:
        """Bucket of each indexed vector.  A further component gives all of them the same length,
        so that the largest inner product is the least distance."""
        extra = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.floor(self._places(table, vectors, extra)).astype(np.int64) @ self._factors(coarse)

    def visited(self, table: int, queries: np.ndarray, coarse: bool = False) -> np.ndarray:
        """Buckets that each query visits, in order; coarse buckets use the first functions only."""
        lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        places = self._places(table, queries * (self.norm / lengths), np.zeros(len(queries)))
        slots, factors = np.floor(places), self._factors(coarse)
        borders = np.concatenate([places - slots, 1 - (places - slots)], axis=1)
        steps = np.take_along_axis(np.concatenate([np.tile(-factors, (len(queries), 1)), np.tile(factors, (len(queries), 1))], axis=1), borders.argsort(axis=1), axis=1)
        steps = np.concatenate([steps, np.zeros((len(queries), 1), np.int64)], axis=1)
        moved = np.zeros((len(queries), len(self.probes)), np.int64)
        for column in self.probes.T:
            moved += steps[:, column]
        return (slots.astype(np.int64) @ factors)[:, None] + moved


def _top(query: np.ndarray, vectors: np.ndarray, first_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` vectors with the largest inner products, ties to smaller ids."""
    near = np.arange(len(vectors))
    if len(vectors) > k:
        rough = vectors @ query
        near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max())
    scores = (vectors[near] * query).sum(axis=1)  # row by row, so that equal vectors score alike
    best = np.lexsort((first_ids[near], -scores))[:k]
    return near[best], scores[best]


def _answer(rows: pa.Table, asked: pa.Table, width: int, k: int, tables: Tables | None = None, table: int = 0) -> pa.Table:
    """``query_id, ids, vector, score`` of each query's best rows: of all, or of those in the buckets that it visits."""
    vectors, queries = matrix(rows.column("vector"), width), matrix(asked.column("vector"), width)
    first_ids = rows.column("first_id").to_numpy()
    if tables:
        buckets = tables.buckets(table, vectors)
        order = buckets.argsort(kind="stable")
        buckets = buckets[order]
    owner, found, scores = [], [], []
    for begin in range(0, len(queries), 128):
        part = queries[begin : begin + 128]
        if tables:
            visited = tables.visited(table, part)
            starts, ends = np.searchsorted(buckets, visited), np.searchsorted(buckets, visited, "right")
        for i, query in enumerate(part):
            if tables:
                hit = np.flatnonzero(ends[i] > starts[i])
                if not len(hit):
                    continue
                these = order[np.concatenate([np.arange(starts[i, j], ends[i, j]) for j in hit])]
                best, score = _top(query, vectors[these], first_ids[these], k)
                best = these[best]
            else:
                best, score = _top(query, vectors, first_ids, k)
            owner.append(np.full(len(best), begin + i))
            found.append(best)
            scores.append(score)
    owner, found = (pa.array(np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64)) for x in (owner, found))
    picked = rows.select(["ids", "vector"]).take(found)
    return pa.table([asked.column("vec_id").take(owner), *picked.columns, pa.array(np.concatenate([*scores, np.empty(0)]))], ["query_id", "ids", "vector", "score"])


def _blocks(size: str, rows: int):
    return F.greatest(F.ceil(F.col(size) / rows), F.lit(1)).cast("int")


def _meet(rows: DataFrame, queries: DataFrame, keys: list[str], answer, schema: str) -> DataFrame:
    """Apply ``answer`` to the rows and queries of each value of ``keys``, large groups in blocks."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).join(queries.groupBy(*keys).agg(F.count("*").alias("n_queries")), keys)
    sizes = saved(sizes.select(*keys, _blocks("n_rows", _ROWS).alias("row_blocks"), _blocks("n_queries", _QUERIES).alias("query_blocks")), "group-sizes")

    def dealt(df: DataFrame, name: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(name), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return df.join(sizes, keys).withColumn(f"{own}_block", block).withColumn(f"{other}_block", every).drop("row_blocks", "query_blocks")

    together = [*keys, "row_block", "query_block"]
    return dealt(rows, "first_id", "row", "query").groupBy(*together).cogroup(dealt(queries, "vec_id", "query", "row").groupBy(*together)).applyInArrow(answer, schema)


def _fit(sample: list, width: int, count: int, norm: float, tables: int, recall: float) -> Tables:
    """Tables and number of probes that find the share ``recall`` of the sampled queries' neighbours."""
    queries, near = (np.array([r[c] for r in sample], float).reshape(-1, width) for c in ("query", "vector"))
    units = queries * (norm / np.sqrt((queries**2).sum(axis=1, keepdims=True)))
    distance = np.sqrt(np.maximum(2 * norm**2 - 2 * (units * near).sum(axis=1), 0))
    slot = 2.5 * float(np.median(distance)) or norm
    for functions in range(max(0, int(math.log2(count / 32))), -1, -1):
        fitted = Tables.draw(tables, functions, width, slot, norm)
        first = np.full(len(near), _PROBES)
        for table in range(tables):
            for begin in range(0, len(near), 256):
                part = slice(begin, begin + 256)
                hit = fitted.visited(table, queries[part]) == fitted.buckets(table, near[part])[:, None]
                first[part] = np.minimum(first[part], np.where(hit.any(axis=1), hit.argmax(axis=1), _PROBES))
        enough = int(np.sort(first)[math.ceil(recall * len(first)) - 1])
        if enough < _PROBES:
            fitted.probes = fitted.probes[: enough + 1]
            fitted.coarse = min(functions, max(0, math.ceil(math.log2(count / _ROWS))))
            return fitted
    raise AssertionError("a table without functions has one bucket, which holds all")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, recall: float = 0.94) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` rows found with the largest inner products.

    Both tables have ``vec_id`` and ``vector``.  About the share ``recall`` of the
    true nearest rows is found.  A query that its buckets leave with fewer than
    ``k`` rows is answered exactly, so that none comes back short.  A row is no
    candidate for a query of its own id.  Ties go to smaller ids.

    Rows with a null id, a null or zero vector, or a null or non-finite component
    take no part.  Equal vectors are indexed once, with as many ids as could ever
    be among the nearest.  Of several vectors with one id, a row counts by its best
    and a query by its least.  Missing components of
    shorter vectors count as 0.  Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        known = df.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where("vec_id is not null and vector is not null")
        return known.where(finite & F.exists("vector", lambda x: x != 0))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    least = usable(rows).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    vectors = least.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    vectors = saved(vectors.select("ids", F.get("ids", F.lit(0)).alias("first_id"), "vector"), "distinct-vectors")
    queries = saved(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, width, norm = vectors.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squares))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"query_id long, ids array<long>, vector {kind}, score double"

    def exactly(asked: DataFrame) -> DataFrame:
        whole = F.lit(0).alias("group")
        return _meet(vectors.select("*", whole), asked.select("*", whole), ["group"], lambda these, some: _answer(these, some, width, k + 1), schema)

    def ranked(found: DataFrame) -> DataFrame:
        each = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
        each = each.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    true = exactly(sample).where(F.array_size("ids") + F.when(F.array_contains("ids", F.col("query_id")), -1).otherwise(0) > 0)
    true = true.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    pairs = true.join(sample.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id").select("query", "vector").collect()
    if not pairs:
        return ranked(exactly(queries))
    pairs = [{c: [*r[c], *[0.0] * (width - len(r[c]))] for c in ("query", "vector")} for r in pairs]
    fitted = _fit(pairs, width, count, norm, tables, recall)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every table, with its coarse bucket."""
        for batch in batches:
            points = matrix(pa.chunked_array([batch.column("vector")]), width)
            for table in range(tables):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), table, np.int32)), pa.array(fitted.buckets(table, points, coarse=True)), *batch.columns], ["table", "group", *batch.schema.names])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every coarse bucket that it visits."""
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                points = matrix(pa.chunked_array([part.column("vector")]), width)
                for table in range(tables):
                    groups = [np.unique(row) for row in fitted.visited(table, points, coarse=True)]
                    owner = pa.array(np.repeat(np.arange(len(points)), [len(g) for g in groups]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(owner), table, np.int32)), pa.array(np.concatenate(groups)), *(c.take(owner) for c in part.columns)], ["table", "group", *part.schema.names])

    index = vectors.mapInArrow(placed, f"table int, group long, ids array<long>, first_id long, vector {kind}")
    asked = queries.mapInArrow(sent, f"table int, group long, vec_id long, vector {queries.schema['vector'].dataType.simpleString()}")

    def search(key: tuple, these: pa.Table, some: pa.Table) -> pa.Table:
        return _answer(these, some, width, k + 1, fitted, key[0].as_py())

    found = saved(ranked(_meet(index, asked, ["table", "group"], search, schema)), "neighbours")
    others = vectors.agg(F.sum(F.array_size("ids"))).first()[0] - 1
    answered = found.groupBy("query_id").count().where(F.col("count") >= min(k, others)).select(F.col("query_id").alias("vec_id"))
    short = saved(queries.join(answered, "vec_id", "left_anti"), "short-answers")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(ranked(exactly(short)))

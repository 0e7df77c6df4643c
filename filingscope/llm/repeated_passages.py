"""Removal of passages that occur more than once anywhere in a corpus, byte-exact.

The index is a family of sparse suffix arrays whose sizes double.  A new batch
gets its own array, in the order of its suffixes' bytes, which is merged with
the newest level while both hold as many batches.  The last batch is scanned
together with all levels, which yields the suffix starts that occur more than
once.  Each array is spread over partitions by suffix start, so equal starts of
all levels meet in one place.

Only sampled suffixes are indexed.  A suffix is sampled where the hash of its
first bytes is the least within a window, so any string as long as a match
holds a sample at the same place in each of its copies.  Matches are then
settled on the surrounding bytes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.bytetext import RangeHash, flat_bytes, map_slices, mix, whole_groups
from filingscope.llm.components import maybe_in, put_back, saved, set_aside

#: Bytes at a suffix's start that decide whether it is sampled, and by which it is sorted.
_HEAD = 32
#: Surroundings compared together in a task.
_GROUP = 2_048
#: Surroundings of one suffix start from which they are compared by a shuffle instead.
_LARGE = 16_384
_PLACE = "text_id long, pos int, last int, n long, start binary, context long"


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of each run of ``width``, by start."""
    n = len(values) - width + 1
    padded = np.resize(values, -(-len(values) // width) * width)
    padded[len(values) :] = values[-1]
    blocks = padded.reshape(-1, width)
    from_left = pick.accumulate(blocks, axis=1).ravel()
    from_right = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(from_right[:n], from_left[width - 1 : width - 1 + n])


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, RangeHash]:
    """Sampled positions with the hashes of their first bytes.

    Every string of ``length`` bytes inside a text holds a sample, placed by the string alone.
    """
    width, hashes = length - _HEAD + 1, RangeHash(data)
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), hashes
    heads = hashes.all_of(_HEAD) | np.uint64(1)
    least = _over_windows(heads, width, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    least[np.arange(length, length + len(least)) > ends] = 0
    chosen = _over_windows(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width, np.maximum) == heads
    at = np.flatnonzero(chosen)
    return at, heads[at], hashes


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Sampled suffixes of each text: their first bytes, and a hash of all bytes that a match over them can reach.

    A text that repeats a short pattern is sampled at each repeat.  Such suffixes
    with equal surroundings form one row, from ``pos`` to ``last``, of ``n`` suffixes.
    """

    def sample(part: pa.RecordBatch) -> pa.RecordBatch | None:
        data, offsets = flat_bytes(part.column("text"))
        at, _, hashes = sampled_suffixes(data, offsets, length)
        row = np.searchsorted(offsets, at, "right") - 1
        start, end = np.maximum(at - (length - _HEAD), offsets[row]), np.minimum(at + length, offsets[row + 1])
        context = mix(hashes.of(start, end) + (at - start).astype(np.uint64))
        order = np.lexsort((at, context, row))
        at, row, context = at[order], row[order], context[order]
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(context, prepend=context[:1]) != 0) | (np.diff(at, prepend=at[:1]) > length))
        ends = np.append(first[1:], len(at))[: len(first)]
        last, at, row = at[ends - 1], at[first], row[first]
        starts = data[at[:, None] + np.arange(_HEAD)]
        starts = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(np.arange(0, starts.size + 1, _HEAD, dtype=np.int32)), pa.py_buffer(starts)])
        arrays = [part.column("text_id").take(pa.array(row)), pa.array(at - offsets[row], pa.int32()), pa.array(last - offsets[row], pa.int32())]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(ends - first), starts, pa.array(context[first].view(np.int64))], ["text_id", "pos", "last", "n", "start", "context"])

    return map_slices(texts, "text", _PLACE, sample)


class SuffixLevels:
    """Suffix arrays in levels, each of at least twice as many batches as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index one batch, merging it with all levels that have become as large."""
        batches = 1
        while self.levels and self.levels[-1][0] == batches:
            suffixes = suffixes.union(self.levels.pop()[1])
            batches *= 2
        self.levels.append((batches, saved(suffixes.repartition("start").sortWithinPartitions("start"), "suffix-level")))

    def scan(self, suffixes: DataFrame) -> DataFrame:
        """Merge a new batch with all levels; the suffixes of either whose start occurs more than once."""
        merged = reduce(DataFrame.union, (table for _, table in self.levels), suffixes)
        return merged.repartition("start").withColumn("found", F.sum("n").over(Window.partitionBy("start"))).where("found > 1").drop("found")


def _surroundings(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around each place that a match over it can reach, and how many lie before it."""
    listed = places.groupBy("text_id").agg(F.collect_list(F.struct("pos", "gram", "copies", "rivals")).alias("places"))
    documents = documents.where(maybe_in(places.select("text_id").distinct(), "text_id"))
    joined = documents.join(listed, "text_id").dropDuplicates(["text_id"])

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_bytes(part.column("text"))
        lists = part.column("places")
        row, flat = lists.value_parent_indices().to_numpy(), lists.flatten()
        at = flat.field("pos").to_numpy() + offsets[row]
        start, end = np.maximum(at - (length - _HEAD), offsets[row]), np.minimum(at + length, offsets[row + 1])
        raw = data.tobytes()
        around = pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())
        ids = part.column("text_id").take(pa.array(row))
        return pa.RecordBatch.from_arrays(
            [ids, flat.field("pos"), flat.field("gram"), flat.field("copies"), flat.field("rivals"), pa.array(at - start, pa.int32()), around],
            ["text_id", "pos", "gram", "copies", "rivals", "before", "around"],
        )

    return map_slices(joined, "text", "text_id long, pos int, gram long, copies long, rivals long, before int, around binary", cut)


def _string_hashes(part: pa.RecordBatch, length: int) -> np.ndarray:
    """Hash of each string of ``length`` bytes over a place, by row and shift; 0 where the text is too short."""
    reach = length - _HEAD
    data, offsets = flat_bytes(part.column("around"))
    first = offsets[:-1] - (reach - part.column("before").to_numpy())
    start = first[:, None] + np.arange(reach + 1)
    fits = (start >= offsets[:-1, None]) & (start + length <= offsets[1:, None])
    start = np.where(fits, start, 0)
    grams = part.column("gram").to_numpy().view(np.uint64)[:, None]
    keys = mix(RangeHash(data).of(start, np.where(fits, start + length, 0)) + mix(grams + np.arange(reach + 1, dtype=np.uint64)))
    return np.where(fits, keys | np.uint64(1), np.uint64(0))


def _covered_runs(part: pa.RecordBatch, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges [lo, hi) of the text that the repeated strings cover."""
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    shift = part.column("pos").to_numpy()[row] - (length - _HEAD)
    ids = part.column("text_id").take(pa.array(row))
    return pa.RecordBatch.from_arrays([ids, pa.array(shift + first, pa.int32()), pa.array(shift + last + length, pa.int32())], ["text_id", "lo", "hi"])


def _settled(around: DataFrame, length: int) -> DataFrame:
    """Covered ranges of places whose surroundings are unique as a whole."""

    def compare(batches):
        for part in whole_groups(batches, "gram", _GROUP):
            keys = _string_hashes(part, length)
            _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
            own = part.column("copies").to_numpy() == 1
            again = (counts[inverse].reshape(keys.shape) > 1) | np.isin(keys, np.unique(keys[~own]))
            yield _covered_runs(part, again & (keys > 0) & own[:, None], length)

    small = around.where(F.col("rivals") <= _LARGE).repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "text_id long, lo int, hi int")

    def spell(part: pa.RecordBatch) -> pa.RecordBatch:
        keys = _string_hashes(part, length)
        row, shift = np.nonzero(keys)
        lo = part.column("pos").to_numpy()[row] - (length - _HEAD) + shift
        columns = [part.column("text_id").take(pa.array(row)), pa.array(lo, pa.int32()), part.column("copies").take(pa.array(row)), pa.array(keys[row, shift].view(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["text_id", "lo", "copies", "key"])

    strings = map_slices(around.where(F.col("rivals") > _LARGE), "around", "text_id long, lo int, copies long, key long", spell)
    often = strings.groupBy("key").agg(F.sum("copies").alias("n")).where("n > 1").select("key")
    large = strings.where("copies = 1").join(often, "key", "left_semi").select("text_id", "lo", (F.col("lo") + length).alias("hi"))
    return small.union(large)


def remove_repeated_passages(documents: DataFrame, length: int = 200, batches: int = 4, whole_characters: bool = False) -> DataFrame:
    """The documents with ``n_bytes, n_removed, n_spans`` and ``kept``, the bytes that remain.

    A byte goes if it lies in a string of ``length`` bytes that also starts at
    another place, in the same text or another; all copies go.  Matches never
    cross texts.  ``whole_characters`` keeps a character of which only some
    bytes would go, so that the rest is valid UTF-8.

    Null texts count as empty.  Repeated rows are copies of each other.  Texts
    shorter than ``length`` stay as they are.  Columns of the four result names
    are replaced.  An empty table gives an empty table.  The texts are indexed in
    ``batches``, dealt by a hash of the text.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    documents = documents.drop(*results, "text_id", "lows", "highs").withColumn("text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    names = [c for c in documents.columns if c != "text_id"]
    index = SuffixLevels()
    parts = [_suffixes(documents.select("text_id", "text").where(F.pmod("text_id", F.lit(batches)) == i), length) for i in range(batches)]
    for part in parts[:-1]:
        index.add(part)

    by_start, same = Window.partitionBy("start"), Window.partitionBy("start", "context")
    places = index.scan(parts[-1]).groupBy("start", "context", "text_id", "pos", "last").agg(F.sum("n").alias("n"))
    places = places.withColumn("copies", F.sum("n").over(same)).withColumn("first", F.row_number().over(same.orderBy("text_id", "pos")) == 1)
    unsettled = F.min("copies").over(by_start) == 1
    places = places.withColumn("rivals", F.when(unsettled, F.sum(F.col("first").cast("long")).over(by_start)))
    places = saved(places.where("copies > 1 or rivals > 1").select("text_id", "pos", "last", F.xxhash64("start").alias("gram"), "copies", "rivals", "first"), "suffix-places")

    whole = places.where("copies > 1").select("text_id", (F.col("pos") - (length - _HEAD)).alias("lo"), (F.col("last") + length).alias("hi"))
    around = _surroundings(documents.select("text_id", "text"), places.where("first and rivals > 1"), length)
    partly = _settled(saved(around, "suffix-surroundings"), length)
    ranges = whole.union(partly).groupBy("text_id").agg(F.collect_list(F.struct("lo", "hi")).alias("x"))
    ranges = saved(ranges.select("text_id", F.col("x.lo").alias("lows"), F.col("x.hi").alias("highs")), "repeated-ranges")
    touched = maybe_in(ranges.select("text_id"), "text_id")
    none = F.array().cast("array<int>")
    found = documents.where(touched).join(ranges, "text_id", "left").union(documents.where(~touched).select("text_id", *names, none.alias("lows"), none.alias("highs")))

    def drop(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_bytes(part.column("text"))
        change = np.zeros(len(data) + 1, np.int32)
        lows, highs = part.column("lows"), part.column("highs")
        row = lows.value_parent_indices().to_numpy()
        np.add.at(change, np.maximum(lows.flatten().to_numpy() + offsets[row], offsets[row]), 1)
        np.add.at(change, np.minimum(highs.flatten().to_numpy() + offsets[row], offsets[row + 1]), -1)
        gone = np.cumsum(change[:-1]) > 0
        if whole_characters and len(data):
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff([*heads, len(data)]))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        starts = offsets[:-1][np.diff(offsets) > 0]
        opens[starts] = gone[starts]
        before, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
        left = offsets - before
        kept = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
        counts = [pa.array(x, pa.int64()) for x in (np.diff(offsets), np.diff(before), np.diff(spans))]
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *counts, kept.cast(pa.binary())], [*names, *results])

    schema = documents.select(*names).schema
    for name in results[:3]:
        schema = schema.add(name, "long")
    return map_slices(found, "text", schema.add("kept", "binary"), drop)


def without_repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; documents left blank go.

    ``n_chars``, where there is one, follows the text.  All other columns stay.
    """
    used = [c for c in ("text", "n_chars") if c in documents.columns]
    found = remove_repeated_passages(set_aside(documents, *used), length, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    found = found.withColumn("text", text).where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in used:
        found = found.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return put_back(found, documents, *used)

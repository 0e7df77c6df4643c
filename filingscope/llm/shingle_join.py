"""Jaccard self-join of documents on word shingles, by vertical partitioning.

All shingles have one global order: rare ones by hash, common ones behind them,
the most common last.  So the number of documents that meet at a shingle of their
prefixes does not grow with the table.
The order is cut into fragments.  The front fragment of a document is its
prefix: two documents at the threshold must share shingles there, and the
overlap counted there bounds the whole one.  The remaining candidates have
their overlap counted fragment by fragment, and the parts are summed per pair.

Documents with equal shingle sets are one node, so copies never multiply pairs.
The candidate pairs tie nodes into clusters.  Each cluster's sets are sent once and
compared within a task, in blocks where there are many, so pairs are never rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.bytetext import RangeHash, flat_bytes, map_slices, mix, row_slices, whole_groups
from filingscope.llm.components import connected_components, maybe_in, put_back, saved, set_aside

#: Shingles counted together in one task.
_BLOCK_SHINGLES = 4_000_000
#: Documents that share a shingle are paired up to twice this number, and tied to one of them beyond it.
_COMMON_DOCS = 32
#: Bits of a shingle's hash that place it in the table of frequencies.
_PLACE_BITS = 22
#: Parts of the shingle order whose overlaps are counted separately.
_FRAGMENTS = 4
#: Documents of a cluster in one block.  A task compares two blocks.
_BLOCK_DOCS = 500
_WORD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than space and control white space, within texts."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid & edge[:-1]
    begins[1:] |= solid[1:] & ~solid[:-1]
    ends = solid & edge[1:]
    ends[:-1] |= solid[:-1] & ~solid[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of the distinct shingles of each text, sorted by row and hash.

    ASCII capitals count as small letters.  A text with fewer words than a
    shingle has its whole word sequence as its only one; one without words has none.
    """
    data, offsets = flat_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = word_ranges(data, offsets)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    word = RangeHash(data).of(starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    count = np.bincount(row, minlength=len(texts))
    left = (np.cumsum(count)[row] - np.arange(len(row))).clip(max=words)  # words from here to the text's end
    first = np.diff(row, prepend=-1) > 0
    take = np.flatnonzero((left == words) | first)
    total = left[take].astype(np.uint64)
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    for k in range(words):
        total = total + np.where(left[take] > k, padded[take + k] * _WORD_FACTORS[k], np.uint64(0))
    hashes, rows = mix(total), row[take]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _set_ids(rows: np.ndarray, hashes: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a hash of the whole set (0 where it is empty)."""
    sizes = np.bincount(rows, minlength=n_texts)
    ids = np.zeros(n_texts, np.uint64)
    if len(rows):
        full = np.flatnonzero(sizes)
        ids[full] = mix(np.add.reduceat(mix(hashes + np.uint64(0x632BE59BD9B4E019)), np.searchsorted(rows, full)) + sizes[full].astype(np.uint64))
    return sizes, ids.view(np.int64)


def _prefix(size: Column | np.ndarray, percent: int):
    """How many of the first shingles hold one in common with any similar document."""
    return size - (size * percent + 99) // 100 + 1


def _profile(documents: DataFrame, words: int) -> DataFrame:
    """Set size and set id per document."""

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        sizes, ids = _set_ids(*shingle_sets(part.column("text"), words), part.num_rows)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_id"), pa.array(sizes, pa.int64()), pa.array(ids)], ["doc_id", "text_id", "n_shingles", "set_id"])

    return map_slices(documents, "text", "doc_id long, text_id long, n_shingles long, set_id long", describe)


def _frequencies(texts: DataFrame, words: int, total: int) -> np.ndarray:
    """How common shingles are, by the first bits of their hash: 0 if rare, and one more for each doubling.

    Every one of the ``total`` shingles is counted, in buckets by hash that hold
    about as many each however large the table is.  Shingles of one place count
    as common as the most common of them, which changes their order but no result.
    """
    bits = min(16, max(1, (2 * total // _BLOCK_SHINGLES).bit_length()))
    rare = _COMMON_DOCS / 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            grams, times = np.unique(np.concatenate([*seen, np.empty(0, np.uint64)]), return_counts=True)
            seen.clear()
            cuts = [*np.searchsorted(grams, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(grams)]
            columns = (grams >> np.uint64(32 - bits)).astype(np.uint32), times.astype(np.int32)
            parts = [pa.array([x[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for x in columns]
            return pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int32()), *parts], ["bucket", "grams", "times"])

        for batch in batches:
            for part in row_slices(batch, "text"):
                seen.append(shingle_sets(part.column("text"), words)[1])
                if sum(map(len, seen)) > _BLOCK_SHINGLES:
                    yield counted()
        if seen:
            yield counted()

    def grade(bucket: pa.Table) -> pa.Table:
        grams, times = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), kind) for c, kind in (("grams", np.uint32), ("times", np.int32)))
        order = np.argsort(grams)
        starts = np.flatnonzero(np.diff(grams[order].astype(np.int64), prepend=-1))
        sums = np.add.reduceat(times[order].astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)
        often = sums > rare
        grades = np.zeros(1 << (_PLACE_BITS - bits), np.uint8)
        np.maximum.at(grades, grams[order][starts][often] >> np.uint32(32 - _PLACE_BITS + bits), np.ceil(np.log2(sums[often] / rare)).astype(np.uint8))
        return pa.table({"bucket": bucket.column("bucket")[:1], "grades": pa.array([grades.tobytes()], pa.binary())})

    buckets = texts.mapInArrow(count, "bucket int, grams binary, times binary").groupBy("bucket").applyInArrow(grade, "bucket int, grades binary")
    common = np.zeros((1 << bits, 1 << (_PLACE_BITS - bits)), np.uint8)
    for bucket, grades in buckets.collect():  # one byte for each place
        common[bucket] = np.frombuffer(grades, np.uint8)
    return common.ravel()


def _postings(texts: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """One row for every shingle in a document's prefix."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def front(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = shingle_sets(part.column("text"), words)
        sizes, ids = _set_ids(rows, hashes, part.num_rows)
        order = np.argsort(rows * 256 + shared.value[hashes >> np.uint64(64 - _PLACE_BITS)], kind="stable")
        keep = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows] < _prefix(sizes, percent)[rows]  # rows is sorted, so it fits the new order too
        rows, hashes = rows[keep], hashes[order][keep]
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[rows]), pa.array(sizes[rows], pa.int32())], ["gram", "node", "size"])

    return map_slices(texts, "text", "gram long, node long, size int", front)


def _fragments(texts: DataFrame, words: int) -> DataFrame:
    """Shingle sets cut at fixed places of the hash order, one row per node and fragment.

    Within a fragment 32 further bits tell shingles apart: two documents of a
    thousand words have one pair in 17,000 that does so by chance.
    """

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = shingle_sets(part.column("text"), words)
        _, ids = _set_ids(rows, hashes, part.num_rows)
        piece = rows * _FRAGMENTS + (hashes >> np.uint64(62)).astype(np.int64)
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(piece)], pa.int32()), pa.array((hashes >> np.uint64(30)).astype(np.uint32).view(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(ids[rows[starts]]), pa.array(piece[starts] % _FRAGMENTS, pa.int32()), lists], ["node", "fragment", "grams"])

    return map_slices(texts, "text", "node long, fragment int, grams array<int>", cut)


def _links_within(part: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """``a, b`` for each node and the least node that it reaches over similar ones of its group."""
    groups, nodes, sizes, fragments = (part.column(c).to_numpy() for c in ("group", "node", "size", "fragment"))
    lists = part.column("grams")
    lengths, grams = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
    found = []
    for begin, end in zip(cuts, cuts[1:]):
        members, first, member = np.unique(nodes[begin:end], return_index=True, return_inverse=True)
        if len(members) < 2:
            continue
        size = sizes[begin:end][first].astype(np.int64)
        owner, gram = np.repeat(member, lengths[begin:end]), grams[offsets[begin] : offsets[end]]
        fragment = np.repeat(fragments[begin:end], lengths[begin:end])
        shared = np.zeros((len(members), len(members)), np.int64)
        for k in range(_FRAGMENTS):
            inside = fragment == k
            _, column, count = np.unique(gram[inside], return_inverse=True, return_counts=True)
            rank = np.cumsum(count > 1) - 1
            repeated = count[column] > 1
            column, row = rank[column[repeated]], owner[inside][repeated]
            for start in range(0, int(rank[-1]) + 1 if len(rank) else 0, 4096):
                here = (column >= start) & (column < start + 4096)
                present = np.zeros((len(members), 4096 if rank[-1] - start >= 4096 else int(rank[-1]) - start + 1), np.float32)
                present[row[here], column[here] - start] = 1
                shared += (present @ present.T).astype(np.int64)
        similar = shared * (100 + percent) >= (size[:, None] + size) * percent
        np.fill_diagonal(similar, True)
        label, before = np.arange(len(members)), None
        while before is None or (label != before).any():
            before, label = label, np.where(similar, label, len(members)).min(axis=1)
        tied = np.flatnonzero(label != np.arange(len(members)))
        found.append((members[tied], members[label[tied]]))
    ends = [np.concatenate([x[i] for x in found] or [np.empty(0, np.int64)]) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ends], ["a", "b"])


def _links(clusters: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar nodes of each cluster (``node, size, component``).

    Similar sets differ little in size, so a node meets those of its own size
    class and the next only.
    """
    level = F.floor(F.ln("size") / math.log(100 / percent) + 1e-9)
    placed = clusters.withColumn("level", F.explode(F.array(level, level + 1)))
    counts = placed.groupBy("component", "level").agg(F.count("*").alias("members")).where("members > 1")
    placed = placed.join(counts, ["component", "level"]).withColumn("blocks", F.ceil(F.col("members") / _BLOCK_DOCS).cast("int"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block))
    placed = placed.withColumn("own", block).withColumn("other", F.explode(others))
    group = F.xxhash64("component", "level", F.least("own", "other"), F.greatest("own", "other"))
    sets = placed.select(group.alias("group"), "node", "size").join(fragments, "node").repartition("group").sortWithinPartitions("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "group", 4 * _BLOCK_DOCS):
            yield _links_within(part, percent)

    return sets.mapInArrow(compare, "a long, b long")


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, root`` of each row; linked texts share a root, those without words have none."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    rows = saved(_profile(texts, words), "shingle-profile")
    common = _frequencies(texts, words, rows.agg(F.sum("n_shingles")).first()[0] or 0)

    by_gram = Window.partitionBy("gram")
    postings = _postings(texts, common, words, percent).repartition("gram").dropDuplicates(["gram", "node"])
    postings = saved(postings.withColumn("docs", F.count("*").over(by_gram)).where("docs > 1"), "shingle-postings")

    long_enough = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    few, many = postings.where(F.col("docs") <= 2 * _COMMON_DOCS), postings.where(F.col("docs") > 2 * _COMMON_DOCS)
    lists = few.groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("node", "size"))).alias("all"))
    met = (
        lists.select("all", F.posexplode("all").alias("i", "x"))
        .select(F.col("x.node").alias("a"), F.col("x.size").alias("size_a"), F.explode(F.expr("slice(all, i + 2, size(all))")).alias("y"))
        .select("a", F.col("y.node").alias("b"), "size_a", F.col("y.size").alias("size_b"))
        .where(long_enough)
    )
    behind = F.greatest(*(F.col(s) - _prefix_sql(s, percent) for s in ("size_a", "size_b")))
    uncounted = many.groupBy(F.col("node").alias("a")).agg(F.count("*").alias("more"))
    counted = met.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("front")).join(uncounted, "a", "left")
    reachable = (F.col("front") + F.coalesce("more", F.lit(0)) + behind) * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    pairs = saved(counted.where(reachable).drop("more"), "shingle-pairs")

    # a shingle with very many documents ties each of them to one
    centre = F.min("node").over(by_gram)
    edges = pairs.select("a", "b").union(many.select(F.col("node").alias("a"), centre.alias("b"))).distinct()
    sizes = rows.where("n_shingles > 0").groupBy(F.col("set_id").alias("node")).agg(F.min("text_id").alias("text_id"), F.first("n_shingles").alias("size"))
    clusters = saved(connected_components(edges).join(sizes, "node"), "shingle-clusters")
    needed = texts.select("text_id", "text").where(maybe_in(clusters.select("text_id"), "text_id"))
    fragments = _fragments(needed, words).repartition("node").dropDuplicates(["node", "fragment"])
    groups = connected_components(saved(_links(clusters.drop("text_id"), fragments, percent), "shingle-links"))

    sets = rows.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
    root = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    return sets.select("doc_id", "text_id", "n_shingles", root.alias("root"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document row.

    Two documents link when the distinct shingles that they share are at least
    ``percent`` per cent of those in either.  ``component_id`` is the smallest
    doc_id reachable over links, the document's own included.

    Null, empty and blank texts have no shingles and link with nothing, not even
    each other.  Repeated rows each return a row.  A null doc_id is kept; its
    component is the smallest known id, or null if there is none.  Other columns
    are ignored.  Shingles are compared by 64-bit hash.
    """
    sets = _grouped(documents, words, percent)
    smallest = sets.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return sets.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def _prefix_sql(size: str, percent: int) -> Column:
    return F.expr(f"{size} - ({size} * {percent} + 99) div 100 + 1")


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row of each group of similar ones: that of the smallest doc_id.

    Rows without a doc_id come last; different texts of one doc_id follow a hash
    of the text.  Rows equal in both are one document.  Texts without words are
    all kept.
    """
    grouped = _grouped(documents, words, percent)
    rows = grouped.where("root is not null").groupBy("root", "doc_id", "text_id").agg(F.count("*").alias("n"))
    rows = rows.withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_id"))
    rows = rows.join(rows.groupBy("root").agg(F.min("place").alias("first")), "root")
    row_id = F.xxhash64("doc_id", "text_id").alias("row_id")
    blank = grouped.where("root is null").select(row_id, F.lit(True), F.lit(1).cast("long"))
    rows = saved(rows.select(row_id, (F.col("place") == F.col("first")).alias("stays"), "n").union(blank), "row-fates")
    surplus = rows.where("n > 1 or not stays").drop("n")

    # whole texts are shuffled only where the bit tables leave open whether a row stays
    named = set_aside(documents, "doc_id", "text").withColumn("row_id", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    touched = maybe_in(surplus.select("row_id"), "row_id")
    unsure = named.where(touched & maybe_in(rows.where("stays").select("row_id"), "row_id"))
    unsure = unsure.join(surplus, "row_id", "left").where("stays is null or stays")
    unsure = unsure.withColumn("single", F.when(F.col("stays").isNull(), F.monotonically_increasing_id())).dropDuplicates(["row_id", "single"])
    return put_back(named.where(~touched).union(unsure.select(named.columns)), documents, "doc_id", "text")

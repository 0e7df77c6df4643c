"""Documents as token pieces, packed into few sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.bytetext import SLICE_BYTES, flat_bytes, map_slices
from filingscope.llm.components import saved
from filingscope.llm.packing_plan import plan

#: Words whose ids a task remembers; it starts afresh beyond that.
_WORDS = 1_500_000
#: Bytes of text encoded together.  The more there are, the fewer words are looked up again.
TEXT_BYTES = 4_000_000
#: Parts in which the pieces of one length are numbered.
_PARTS = 64


class WordEncoder:
    """Token ids of whole texts from the ids of their words, each encoded once.

    Fits tokenizers that never join characters across white space.  A word also
    ends before a full stop or comma that follows a letter, where such
    tokenizers always cut, and its first letter is lower-cased as they do.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and where each text's begin, with the end behind."""
        data, offsets = flat_bytes(texts)
        capital = (data >= 65) & (data <= 90)
        letter = capital | ((data >= 97) & (data <= 122))
        stops = np.flatnonzero(((data[1:] == 46) | (data[1:] == 44)) & letter[:-1]) + 1
        capital[1:] &= data[:-1] <= 32
        spaced = np.insert(data + np.where(capital, 32, 0).astype(np.uint8), stops, 32)
        offsets = offsets + np.searchsorted(stops, offsets)
        split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spaced)]))
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_pylist()
        if len(self.known) > _WORDS:
            self.forget()
        new = [w for w in names if w not in self.known]
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = len(self.known)
            self.ids.extend(encoded.ids)
            self.starts.append(len(self.ids))
        word = np.array([self.known[w] for w in names], np.int64)[words.indices.to_numpy()]
        starts = np.array(self.starts)
        counts = (starts[1:] - starts[:-1])[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.array(self.ids, np.uint32)[np.repeat(starts[word] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


_encoders: dict[str, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's tokens and ``end_id`` behind them.

    Only documents longer than ``capacity`` are cut, into full pieces and a rest.
    ``with_ids`` adds the ids themselves.  Null texts count as empty.
    """

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        ids, bounds = _encoders[tokenizer].encode(part.column("text"))
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        pieces = -(-np.diff(bounds) // capacity)
        row = np.repeat(np.arange(part.num_rows), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = bounds[row] + piece * capacity
        end = np.minimum(begin + capacity, bounds[row + 1])
        check = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
        columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()), pa.array(end - begin, pa.int64()), pa.array(check, pa.int64())]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array([*begin, len(ids)], pa.int32()), pa.array(ids.astype(np.int32))))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_slices(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", schema, cut, SLICE_BYTES if with_ids else TEXT_BYTES)  # ids take more memory than all else


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 within each sequence.

    Needs columns ``doc_id, piece, length`` with lengths from 1 to ``capacity``.
    Only the histogram of lengths reaches the Spark driver.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    runs = plan(histogram)
    shared = pieces.sparkSession.sparkContext.broadcast(((runs.length << 44) + runs.first, runs.sequence, runs.first, runs.offset))

    numbered = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_PARTS)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    earlier = numbered.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before.alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = numbered.withColumn("rank", rank).join(earlier, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))

    names = pieces.columns

    def place(batches):
        keys, sequence, first, offset = shared.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            columns = [*(batch.column(c) for c in names), pa.array(sequence[run] + rank - first[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    return numbered.select(*names, "rank").mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Place of every token piece of ``documents`` in sequences of at most ``capacity`` tokens.

    Null and empty texts hold the end token alone.  Repeated rows are packed
    once each.  An empty table gives an empty table; other columns are ignored.
    """
    return pack(saved(token_pieces(documents, tokenizer, capacity, end_id, with_ids), "token-pieces"), capacity)

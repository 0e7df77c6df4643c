"""Conversations as training windows of a token budget, with a loss mask.

Prefix sums of the turns' tokens choose spans of whole turns.  Each window
begins with the conversation's system turn and some of the turns before its
span.  Such repeated turns are never under the loss mask, so every assistant
text is a target exactly once.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.llm.bytetext import map_slices, whole_groups
from filingscope.llm.packing import TEXT_BYTES, WordEncoder

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Turn numbers summed together before the sums of a conversation are added up.
_TURNS = 256
#: Windows' worth of tokens that one task formats together.
_WINDOWS = 64
_encoders: dict[str, WordEncoder] = {}


def escape(text: str) -> str:
    """Text without ``<|``: a backslash goes between, one more where some are already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL)


def _formatted(role: str, text: str) -> tuple[str, str]:
    """What stands before a turn's end mark: its head and its escaped text."""
    return f"{START}{_role(role)}\n", escape(text)


def _windows(rows: list[dict], budget: int, history: int) -> list[tuple]:
    """Formatted windows over the new turns of ``rows``, which are in order."""
    system = [r for r in rows if r["kind"] == "system"]
    turns = [r for r in rows if r["kind"] != "system"]
    if not turns:  # a turn from before goes on through this whole part
        return []
    opened = bool(system) and turns[0]["first"]  # the system turn itself is the first turn here
    sums = np.concatenate([[0], np.cumsum([r["tokens"] for r in turns])])
    at, found = sum(r["kind"] == "before" for r in turns), []
    while at < len(turns):
        room = budget - sum(r["tokens"] for r in system)
        begin = min(at, int(np.searchsorted(sums, sums[at] - max(0, min(history, room // 2)))))
        begin = max(begin, min(at, int(np.searchsorted(sums, sums[at + 1] - room))))  # the next turn comes before history
        fixed = [] if opened and begin == 0 else system
        room = room if fixed else budget
        end = max(at + 1, int(np.searchsorted(sums, sums[begin] + room, "right")) - 1)
        text, spans, length = [], [], 0
        for k, turn in enumerate([*fixed, *turns[begin:end]]):
            head, body = _formatted(turn["role"], turn["text"])
            if k >= len(fixed) + at - begin and turn["role"] == "assistant":
                spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
            text.append(f"{head}{body}{END}\n")
            length += len(text[-1])
        found.append(("".join(text), spans, len(fixed) + at - begin))
        at = end
    return found


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 4096, history: int = 1024) -> DataFrame:
    """``conv_id, part, window, text, loss, n_repeated`` of each training window.

    ``loss`` lists the code point ranges of ``text`` that are targets, and the
    first ``n_repeated`` turns of a window repeat earlier ones.  Windows keep to
    ``budget`` tokens unless a single new turn with its system turn is longer.

    Turns follow ``turn``, nulls first; ties follow role and text.  Null roles and
    texts count as empty.  Repeated rows are turns of their own.  Rows of a null
    conv_id form one conversation.  Other columns are ignored.
    """

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        turns = [f"{''.join(_formatted(*turn))}{END}\n" for turn in zip(part.column("role").to_pylist(), part.column("text").to_pylist())]
        tokens = np.diff(_encoders[tokenizer].encode(pa.array(turns, pa.string()))[1])
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.int64())], [*part.schema.names, "tokens"])

    clean = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = map_slices(clean, "text", "conv_id long, turn long, role string, text string, tokens long", count, TEXT_BYTES)
    counted = counted.withColumn("conv", F.xxhash64("conv_id")).withColumn("block", F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit(_LEAST_BLOCK)))

    whole, earlier = Window.partitionBy("conv"), Window.partitionBy("conv").orderBy("block")
    blocks = counted.groupBy("conv", "block").agg(F.sum("tokens").alias("sum"))
    blocks = blocks.select("conv", "block", (F.sum("sum").over(earlier) - F.col("sum")).alias("before_block"), F.sum("sum").over(whole).alias("all"))
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = counted.withColumn("end", F.sum("tokens").over(inside)).join(blocks, ["conv", "block"]).withColumn("end", F.col("end") + F.col("before_block"))

    stride = budget * _WINDOWS
    part, start = F.floor((F.col("end") - F.col("tokens")) / stride), F.col("end") - F.col("tokens")
    place = lambda number, kind: F.struct(number.cast("long").alias("part"), F.lit(kind).alias("kind"))
    last = F.floor((F.col("all") - 1) / stride)
    is_system = (start == 0) & (F.col("role") == "system")
    later = F.when(is_system & (last > 0), F.transform(F.sequence(F.lit(1).cast("long"), F.greatest(last, F.lit(1))), lambda x: place(x, "system")))
    before = F.when(~is_system & (F.col("end") > (part + 1) * stride - history), F.array(place(part + 1, "before")))
    none = F.array().cast("array<struct<part:bigint,kind:string>>")
    places = F.concat(F.array(place(part, "new")), F.coalesce(later, none), F.coalesce(before, none))
    rows = summed.withColumn("first", start == 0).withColumn("x", F.explode(places)).select("conv_id", "x.part", "x.kind", "end", "role", "text", "tokens", "first")
    rows = rows.withColumn("group", F.xxhash64("conv_id", "part")).repartition("group").sortWithinPartitions("group", "end")

    def write(batches):
        for batch in whole_groups(batches, "group", 2_000):
            groups = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
            out = []
            for begin, end in zip(cuts, cuts[1:]):
                group = batch.slice(begin, end - begin).to_pylist()
                for number, (text, spans, repeated) in enumerate(_windows(_with_system(group), budget, history)):
                    out.append({"conv_id": group[0]["conv_id"], "part": group[0]["part"], "window": number, "text": text, "loss": spans, "n_repeated": repeated})
            yield pa.RecordBatch.from_pylist(out, _WINDOW_SCHEMA)

    return rows.mapInArrow(write, "conv_id long, part long, window long, text string, loss array<struct<start:bigint,end:bigint>>, n_repeated long")


_LEAST_BLOCK = -(1 << 62)
_WINDOW_SCHEMA = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("n_repeated", pa.int64())])


def _with_system(group: list[dict]) -> list[dict]:
    """The rows, with a second one of a system turn that opens them, to be repeated later."""
    opening = group[0]
    if opening["kind"] == "new" and opening["first"] and opening["role"] == "system":
        return [opening | {"kind": "system"}, *group]
    return group


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Each conversation read back from its windows, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` the text under the loss mask.  A conversation's windows pass
    one task in order, one at a time.
    """

    def read(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != now:
                    if state is not None:
                        done.append(close(now, state))
                    now, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in _TURN.findall(row["text"])[row["n_repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{_plain_role(role)}\n{unescape(text)}\n".encode())
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"] : span["end"]])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(row["text"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([close(now, state)], schema)

    def close(conv_id, state) -> dict:
        return dict(zip(schema.names, (conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])))

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(kinds.items()))
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "window")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

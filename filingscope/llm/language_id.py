"""Language identification with piece probabilities, summed over all segmentations.

Each language gives the pieces of a fixed vocabulary their own probabilities.  A
word's likelihood is the sum over all ways to cut it into pieces, found with the
forward algorithm; expectation maximisation fits the probabilities the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.llm.bytetext import map_slices, mix
from filingscope.llm.components import saved

#: Letters of words that are summed over together.
_LETTERS = 400_000
#: Letters after which sums are scaled, to keep long words within the range of doubles.
_SCALED = 16
_ROUNDS = 4
#: Words whose likelihoods a task keeps, so that frequent words are scored once and not with every batch.
_REMEMBERED = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def vocabulary(path: str) -> list[str]:
    """Letter pieces of a SentencePiece model, lower-cased; words begin with ``▁``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.replace("▁", "a").isalpha() and p.rfind("▁") <= 0})


def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hash of the piece of 1, 2, ... ``longest`` letters that begins at each place of each word."""
    total, found = np.zeros(codes.shape, np.uint64), []
    for k in range(min(longest, codes.shape[1])):
        shifted = np.zeros(codes.shape, np.uint64)
        shifted[:, : codes.shape[1] - k] = codes[:, k:]
        total = mix(total * _STEP + shifted)
        found.append(total)
    return found


class PieceModel:
    """Piece probabilities by language.  The last row stands for letters outside the vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.longest = max(map(len, pieces))
        hashes = np.concatenate([_hashes(_letters([p])[0], self.longest)[len(p) - 1][:, 0] for p in pieces])
        order = np.argsort(hashes)
        self.keys, self.languages = hashes[order], languages
        lengths = np.array([*map(len, pieces)])[order]
        start = np.append(0.02 ** np.minimum(lengths, 3), 1e-6)
        self.chance = np.repeat((start / start.sum())[:, None], len(languages), axis=1)

    def _found(self, codes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Row of the piece of each length at each place, or -1."""
        result = []
        for k, hashes in enumerate(_hashes(codes, self.longest)):
            at = np.searchsorted(self.keys, hashes).clip(max=len(self.keys) - 1)
            row = np.where(self.keys[at] == hashes, at, -1 if k else len(self.keys))
            result.append(np.where(np.arange(codes.shape[1]) + k < lengths[:, None], row, -1))
        return result

    def forward(self, codes: np.ndarray, lengths: np.ndarray, rows: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scaled sums over all segmentations of each word's beginnings, and log-likelihoods by language."""
        rows, chance = rows or self._found(codes, lengths), np.vstack([self.chance, np.zeros(len(self.languages))])
        width = codes.shape[1]
        sums, scale = np.zeros((width + 1, len(codes), len(self.languages))), np.zeros((len(codes), len(self.languages)))
        sums[0] = 1
        for end in range(1, width + 1):
            for k in range(min(end, len(rows))):
                sums[end] += sums[end - 1 - k] * chance[rows[k][:, end - 1 - k]]
            if end % _SCALED == 0:
                top = np.maximum(sums[max(0, end - self.longest) : end + 1].max(axis=0), 1e-300)
                live = lengths[:, None] >= end
                scale += np.where(live, np.log(top), 0)
                sums[max(0, end - self.longest) : end + 1] /= np.where(live, top, 1)
        last = sums[lengths, np.arange(len(codes))]
        return sums, np.log(np.maximum(last, 1e-300)) + scale

    def expected(self, codes: np.ndarray, lengths: np.ndarray, counts: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used, on average over the segmentations of the counted words."""
        rows = self._found(codes, lengths)
        chance = np.append(self.chance[:, language], 0)
        width = codes.shape[1]
        ahead, behind = np.zeros((width + 1, len(codes))), np.zeros((width + 1, len(codes)))
        ahead_log, behind_log = np.zeros(ahead.shape), np.zeros(behind.shape)  # what has been divided out at each place
        ahead[0], behind[lengths, np.arange(len(codes))] = 1, 1

        def scale(sums: np.ndarray, logs: np.ndarray, near: slice) -> np.ndarray:
            """Divide the sums that are still to be used by the greatest of them."""
            top = sums[near].max(axis=0)
            top = np.where(top > 0, top, 1)
            sums[near] /= top
            logs[near] += np.log(top)
            return np.log(top)

        divided = np.zeros(len(codes))
        for end in range(1, width + 1):
            for k in range(min(end, len(rows))):
                ahead[end] += ahead[end - 1 - k] * chance[rows[k][:, end - 1 - k]]
            ahead_log[end] = divided
            if end % _SCALED == 0:
                divided = divided + scale(ahead, ahead_log, slice(max(0, end - self.longest), end + 1))
        divided = np.zeros(len(codes))
        for begin in range(width - 1, -1, -1):
            for k in range(min(width - begin, len(rows))):
                behind[begin] += behind[begin + 1 + k] * chance[rows[k][:, begin]]
            behind_log[begin] = divided
            if begin % _SCALED == 0:
                divided = divided + scale(behind, behind_log, slice(begin, begin + self.longest + 1))
        total, used = np.log(behind[0]) + behind_log[0], np.zeros(len(chance))
        for begin in range(width):
            for k in range(min(width - begin, len(rows))):
                row = rows[k][:, begin]
                within = np.exp(ahead_log[begin] + behind_log[begin + 1 + k] - total)
                np.add.at(used, row, ahead[begin] * chance[row] * behind[begin + 1 + k] * within * counts)
        return used[:-1]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points by word, padded with 0, and the words' lengths."""
    joined = np.array(words, dtype=f"U{max(map(len, words), default=1)}")
    codes = joined.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    return codes, (codes > 0).sum(axis=1)


def _words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Word number by occurrence, the distinct words with ``▁`` in front, and where each text's words begin."""
    clean = pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"[^\p{L}]+", " "))
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(clean))
    words = split.flatten().dictionary_encode()
    return words.indices.to_numpy(), words.dictionary.to_pylist(), split.offsets.to_numpy() - split.offsets[0].as_py()


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole words in groups of like length: word number, letters and lengths.  Empty words are left out."""
    sizes = np.array([len(word) + 1 if word else 0 for word in words], int)
    low, high = 0, 6
    while low < sizes.max(initial=0):
        inside = np.flatnonzero((sizes > low) & (sizes <= high))
        for chunk in np.array_split(inside, len(inside) * high // _LETTERS + 1):
            if len(chunk):
                yield chunk, *_letters(["▁" + words[i] for i in chunk])
        low, high = high, high * 4 // 3 + 1


def fit(labelled: DataFrame, pieces: list[str], most_documents: int = 2_000) -> PieceModel | None:
    """Piece probabilities of each ``lang`` from about ``most_documents`` of its texts, by a hash of the text.

    Without labelled texts there is no model.
    """
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    model = PieceModel(pieces, sorted(sizes))
    share = F.create_map(*(x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(most_documents / n))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    letters = F.split(F.lower(F.regexp_replace("text", r"[^\p{L}]+", " ")), " ")
    words = saved(sample.select("lang", F.explode(letters).alias("word")).where("word <> ''").groupBy("lang", "word").count(), "language-words")
    for _ in range(_ROUNDS):
        shared = labelled.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = shared.value
            used = np.zeros(now.chance.shape)
            for batch in batches:
                langs, names, counts = (np.array(batch.column(c).to_pylist(), object) for c in ("lang", "word", "count"))
                for i, lang in enumerate(now.languages):
                    own = langs == lang
                    for owner, codes, lengths in _by_length(names[own].tolist()):
                        used[:, i] += now.expected(codes, lengths, counts[own].astype(float)[owner], i)
            row, language = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(language), pa.array(used[row, language])], ["row", "language", "used"])

        used = words.mapInArrow(expect, "row long, language long, used double").groupBy("row", "language").agg(F.sum("used")).collect()
        counts = np.full(model.chance.shape, 0.01)
        for row, language, n in used:
            counts[row, language] += n
        model.chance = counts / counts.sum(axis=0)
    return model


def identify_languages(documents: DataFrame, labelled: Column, vocabulary_path: str) -> DataFrame:
    """``doc_id, lang_pred, score`` of each document.

    Learns from the rows where ``labelled`` holds and ``lang`` is known.  The
    score is the language's share of the likelihood per word, so it stays below
    1 where languages are alike.  Texts that are null or have no letter get
    ``und`` and 0, as all do when nothing is labelled.  Digits and punctuation
    only separate words.  Repeated rows are judged alike.
    """
    model = fit(documents.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text"), vocabulary(vocabulary_path))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored: dict[str, np.ndarray] = {}

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        now = shared.value
        index, words, starts = _words(part.column("text"))
        counts = np.diff(starts)
        names, scores = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
        if now is not None and len(index):
            fresh = [w for w in words if w not in scored]
            if len(scored) + len(fresh) > _REMEMBERED:
                scored.clear()
                fresh = words
            likely = np.zeros((len(fresh), len(now.languages)))
            for owner, codes, lengths in _by_length(fresh):
                np.add.at(likely, owner, now.forward(codes, lengths)[1])
            scored.update(zip(fresh, likely))
            likely = np.array([scored[w] for w in words])
            sums = np.vstack([np.zeros(likely.shape[1]), np.cumsum(likely[index], axis=0)])[starts]
            known = np.flatnonzero((counts > 0) & (np.diff(np.concatenate([[0], np.cumsum(np.array([*map(bool, words)])[index])])[starts]) > 0))
            mean = np.diff(sums, axis=0)[known] / counts[known, None]
            best = mean.argmax(axis=1)
            names[known] = np.array(now.languages, object)[best]
            scores[known] = 1 / np.exp(mean - mean.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return map_slices(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", "doc_id long, lang_pred string, score double", judge)

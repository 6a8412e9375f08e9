"""Phrase mining: word sequences that occur together more often than their parts suggest.

1. The table is read as a few shards. In each, phrases are counted in full, by hash; those that reach
   the shard's part of the support are candidates. A phrase that is frequent overall is so in some shard.
2. Candidates stay if their counts from all shards add up to the support.
3. Short phrases are mined first. A longer one is counted only if all words or word pairs in it stayed.
4. What stayed is counted over the whole table once more, as text, which settles the support.

What stayed is kept as a bit map of fixed size, by hash. Two phrases that share a bit only cost
a count more; they change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.bit_map import bit_map, lengthened, may_hold, shortened
from newswire.llm.storage import stored
from newswire.llm.words import Words, mix, scan_words

LONGEST = 4
#: Texts counted at a time.
CHUNK_BYTES = 1 << 20
#: Phrases whose counts a task holds before it passes them on.
HELD = 1_000_000

#: Lower case for A to Z, one space for a tab, and a line feed for whatever ends a piece.
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[65:91] = _READ_AS[97:123]
_READ_AS[9] = 32
_READ_AS[list(b".,;:!?\n\x0b\x0c\r")] = 10


def _readable(column: pa.Array) -> pa.Array:
    """The texts with letters and separators unified, byte by byte."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_READ_AS[data])]
    return pa.Array.from_buffers(pa.large_binary(), len(column), buffers)


def _in_parts(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, to copy little text at a time."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _phrases(words: Words, languages: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every phrase of ``size`` words within one piece."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    # Both terms only grow, so equal sums mean the same text and the same piece.
    piece = np.cumsum(words.data == 10)[words.starts] + text if len(text) else text
    begins = np.flatnonzero(piece[size - 1 :] == piece[: len(piece) - size + 1]) if len(piece) >= size else piece[:0]
    keys = languages[words.first : words.first + len(words.bounds) - 1][text[begins]]
    return begins, mix(words.window_hashes(size)[begins] ^ keys)


def _language_keys(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _mine(batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], shards: int, inner) -> Iterator[pa.RecordBatch]:
    """``(key, shard, n)``: how often phrases occur in a run of texts.

    ``inner`` has the phrases that stayed of the size mined before, 1 or 2; all in a phrase must be among them.
    """
    step = sizes[0] - 1
    shard = TaskContext.get().partitionId() % shards
    for batch in _in_parts(batches):
        languages = _language_keys(batch.column(2))
        for words in scan_words(_readable(batch.column(0)), CHUNK_BYTES):
            if inner:
                begins, keys = _phrases(words, languages, step)
                stayed = np.zeros(len(words.hashes) + LONGEST, bool)
                stayed[begins] = may_hold(inner.value, keys)
            for size in sizes:
                begins, keys = _phrases(words, languages, size)
                if inner:
                    keys = keys[np.logical_and.reduce([stayed[begins + i] for i in range(size - step + 1)])]
                keys, counts = np.unique(keys, return_counts=True)
                columns = keys.view(np.int64), np.full(len(keys), shard, np.int32), counts.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "shard", "n"])


def _count(batches: Iterator[pa.RecordBatch], candidates) -> Iterator[pa.RecordBatch]:
    """``(lang, size, phrase, n)`` of candidates in a run of texts; size 0 counts all words.

    A phrase is read from the text where it is met first. Its later occurrences are added up by hash, up to ``HELD`` phrases at a time.
    """
    held = [_Tally() for _ in range(LONGEST + 1)]
    for batch in _in_parts(batches):
        names, languages = batch.column(1).to_pylist(), _language_keys(batch.column(2))
        for words in scan_words(_readable(batch.column(0)), CHUNK_BYTES):
            text = np.repeat(np.arange(words.first, words.first + len(words.bounds) - 1), np.diff(words.bounds))
            data = words.data.tobytes()
            for size in range(1, LONGEST + 1):
                begins, keys = _phrases(words, languages, size)
                begins, keys = begins[stay := may_hold(candidates.value, keys)], keys[stay]
                keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
                first = begins[at[new := held[size].add(keys, counts)]]
                spans = zip(words.starts[first].tolist(), words.ends[first + size - 1].tolist())
                held[size].name(keys[new], counts[new], [names[t] for t in text[first].tolist()], [b" ".join(data[a:b].split()) for a, b in spans])
            rows = slice(words.first, words.first + len(words.bounds) - 1)
            keys, at, counts = np.unique(languages[rows], return_index=True, return_inverse=True)
            counts = np.bincount(counts, np.diff(words.bounds), len(keys)).astype(np.int64)
            new = held[0].add(keys, counts)
            held[0].name(keys[new], counts[new], [names[rows][t] for t in at[new].tolist()], [b""] * int(new.sum()))
        if sum(len(tally.keys) for tally in held) > HELD:
            yield from (_counted(tally, size) for size, tally in enumerate(held))
            held = [_Tally() for _ in held]
    yield from (_counted(tally, size) for size, tally in enumerate(held))


class _Tally:
    """Counts of phrases of one size, in the order of their hashes, with language and text."""

    def __init__(self) -> None:
        self.keys, self.counts, self.places = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        # Arrow arrays, as a Python string for each phrase would take more memory.
        self.names, self.phrases = [pa.array([], pa.string())], [pa.array([], pa.binary())]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add to phrases that are known; returns which of the distinct ``keys`` are new."""
        if not len(self.keys):
            return np.ones(len(keys), dtype=bool)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        known = self.keys[at] == keys
        self.counts[at[known]] += counts[known]
        return ~known

    def name(self, keys: np.ndarray, counts: np.ndarray, names: list[str], phrases: list[bytes]) -> None:
        """Take in new phrases, in ascending order of their keys."""
        if not len(keys):
            return
        at = np.searchsorted(self.keys, keys)
        self.places = np.insert(self.places, at, len(self.keys) + np.arange(len(keys)))
        self.keys, self.counts = np.insert(self.keys, at, keys), np.insert(self.counts, at, counts)
        self.names.append(pa.array(names, pa.string()))
        self.phrases.append(pa.array(phrases, pa.binary()))


def _counted(tally: _Tally, size: int) -> pa.RecordBatch:
    counts = np.empty_like(tally.counts)
    counts[tally.places] = tally.counts
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays(tally.names), pa.array(np.full(len(counts), size, np.int32)),
            pa.concat_arrays(tally.phrases), pa.array(counts),
        ],
        ["lang", "size", "phrase", "n"],
    )


def _counts_by_task(texts: DataFrame, candidates) -> DataFrame:
    """``(lang, size, phrase, n)`` of candidates, from each task that met them.

    Most tasks meet most frequent phrases. So there are as many tasks as keep all cores busy, however
    many parts the table has; with a task for each part, the rows would grow with parts times phrases.
    """
    tasks = 2 * texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(tasks).mapInArrow(lambda batches: _count(batches, candidates), "lang string, size int, phrase binary, n long")


def frequent_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, shards: int = 3,
) -> DataFrame:
    """``(lang, size, phrase, n)``: exact counts of all phrases of 1 to 4 words found ``min_count`` times in a language.

    The row of size 0 has the number of all words of the language.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col).cast("binary").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    share = -(-min_count // shards)
    broadcast = docs.sparkSession.sparkContext.broadcast

    def mined(*sizes: int, inner=None) -> np.ndarray:
        counts = texts.mapInArrow(lambda batches: _mine(batches, sizes, shards, inner), "key long, shard int, n long")
        in_shard = [F.sum(F.when(F.col("shard") == s, F.col("n")).otherwise(0)).alias(f"n{s}") for s in range(shards)]
        candidates = counts.groupBy(shortened("key").alias("key")).agg(*in_shard).where(" or ".join(f"n{s} >= {share}" for s in range(shards)))
        return bit_map(candidates.where(" + ".join(f"n{s}" for s in range(shards)) + f" >= {min_count}").select(lengthened("key").alias("key")))

    words = mined(1)
    pairs = mined(2, inner=broadcast(words))
    candidates = broadcast(words | pairs | mined(3, 4, inner=broadcast(pairs)))
    whole = _counts_by_task(texts, candidates).groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return whole.where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, cover_percent: int = 80,
    top: int = 2000, shards: int = 3,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to 4 words.

    A phrase found ``a`` times is cut in two parts found ``l`` and ``r`` times. Its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest, the first of equals. A phrase
    inside a longer frequent one that accounts for ``cover_percent`` of its occurrences is left
    out. ``n`` is the number of words of the language.

    Words are separated by spaces and tabs; punctuation and line breaks end a piece, and no phrase
    goes beyond its piece. A to Z count as lower case. A null text is empty, a null language is ``und``.
    Repeated rows count as often as they occur. Without frequent phrases the result is empty.
    """
    counts = stored(frequent_phrases(docs, text_col, lang_col, min_count, shards), "phrases")
    known = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select(
        "lang", "phrase", "size", "a", F.explode(F.expr(
            "transform(sequence(1, size - 1), k -> struct(k, array_join(slice(w, 1, k), ' ') as first, array_join(slice(w, k + 1, size), ' ') as rest))"
        )).alias("cut"),
    )
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.select("lang", "phrase", "size", "a", "cut.*").join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    # Decimals, as the products may need more than 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(25, 0))) div (cast(l as decimal(25, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest"))
    inner = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(w, i, m), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(25, 0)) >= {cover_percent} * cast(a as decimal(25, 0))")
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = (
        scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    )
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )

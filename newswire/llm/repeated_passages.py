"""Remove passages that occur more than once, found through fixed blocks of words.

A repeat of ``window`` words is found through short blocks. Each text indexes its
non-overlapping blocks of ``BLOCK`` words, and rolling blocks probe that index. Two
copies of a passage lie at any offset to each other's blocks. As a passage holds
``window + 1 - BLOCK`` starts, a run of ``BLOCK`` rolling probes in each such span
meets an indexed block of the other copy at every offset, so the other probes would
find nothing more.

1. Blocks whose hash occurs twice or more are hits.
2. Hits are extended: of all windows around a hit, those whose hash occurs twice or
   more are repeats. Neighbouring ones run together to the longest exact repeat.
3. The words they cover go.

A hash travels with its row's key only. Each task sends a hash once and settles by itself
what it has met more than once, so a passage found in a large share of all texts is not
gathered in one place. Around hits most windows repeat, so the second count reports those
that do not. A text is shuffled once for both lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.storage import stored
from newswire.llm.words import Words, scan_words

BLOCK = 6

#: Per scanned run of texts: the hashes to count and the number of the text each is from.
Keys = Callable[[Words, list], tuple[np.ndarray, np.ndarray]]


def _owner(words: Words) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexed and probing blocks of every text."""
    owner = _owner(words)[: max(0, len(words.hashes) - BLOCK + 1)]
    place = np.arange(len(owner)) - words.bounds[owner]
    chosen = words.window_starts(BLOCK) & ((place % BLOCK == 0) | (place % (window + 1 - BLOCK) < BLOCK))
    return words.window_hashes(BLOCK)[chosen], owner[chosen]


def _within(words: Words, hashes: np.ndarray, found: list) -> np.ndarray:
    """Which of the hashes, one for each word from the first on, are among those found for their text."""
    hit = np.zeros(len(hashes), dtype=bool)
    for k, own in enumerate(found):
        if own:
            span = slice(words.bounds[k], words.bounds[k + 1])
            hit[span] = np.isin(hashes[span], np.frombuffer(own, np.uint64))
    return hit


def _covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Places that lie within ``length`` of a marked start."""
    steps = np.zeros(total + 1, np.int64)
    steps[: len(starts)] += starts
    steps[length : length + len(starts)] -= starts[: total + 1 - length]
    return np.cumsum(steps)[:total] > 0


def _around_hits(words: Words, found: list, window: int) -> np.ndarray:
    """The starts of windows that contain a hit."""
    hit = _within(words, words.window_hashes(BLOCK), found) & words.window_starts(BLOCK)
    sums, spans = np.concatenate(([0], np.cumsum(hit))), window + 1 - BLOCK
    inside = words.window_starts(window)
    return inside & (sums[spans : spans + len(inside)] > sums[: len(inside)])


def _windows(words: Words, found: list, window: int) -> tuple[np.ndarray, np.ndarray]:
    chosen = _around_hits(words, found, window)
    return words.window_hashes(window)[chosen], _owner(words)[: len(chosen)][chosen]


#: What a dealt row holds: hashes met once in a task, hashes met more often, and the latter with their rows.
ONCE, AGAIN, SETTLED = range(3)
DEALT = "part long, kind long, hashes binary, rows binary"


def _packed(kind: int, part: np.ndarray, parts: int, hashes: np.ndarray, rows: np.ndarray) -> list[tuple]:
    order = np.lexsort((rows, part))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return [
        (p, kind, hashes[order[a:b]].tobytes(), b"" if kind == AGAIN else rows[order[a:b]].tobytes())
        for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a
    ]


def _deal(batches: Iterator[pa.RecordBatch], keys: Keys, parts: int, repeated: bool) -> Iterator[pa.RecordBatch]:
    """The hashes of each batch, dealt to parts by hash; what is settled already, by row."""
    for batch in batches:
        rows = batch.column("row").to_numpy()
        found = batch.column("found").to_pylist() if "found" in batch.schema.names else [None] * len(rows)
        hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for words in scan_words(batch.column("text")):
            own, text = keys(words, found[words.first : words.first + len(words.bounds) - 1])
            hashes.append(own)
            owners.append(rows[words.first + text])
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        same = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
        before, after = same[: len(hashes)], same[1 : len(hashes) + 1]
        part = (hashes % np.uint64(parts)).astype(np.int64)
        once, first, again = ~before & ~after, ~before & after, before | after
        out = _packed(ONCE, part[once], parts, hashes[once], owners[once])
        out += _packed(AGAIN, part[first], parts, hashes[first], owners[first])
        if repeated:
            out += _packed(SETTLED, owners[again] % parts, parts, hashes[again], owners[again])
        if out:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["part", "kind", "hashes", "rows"]), preserve_index=False)


def _unpacked(dealt: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(dealt["hashes"]), np.uint64), np.frombuffer(b"".join(dealt["rows"]), np.int64)


def _counted(dealt: pd.DataFrame, parts: int, repeated: bool) -> pd.DataFrame:
    """The hashes of one part that occur more than once, or those that do not, dealt by row."""
    hashes, rows = _unpacked(dealt[dealt["kind"] == ONCE])
    every = np.concatenate((hashes, _unpacked(dealt[dealt["kind"] == AGAIN])[0]))
    order = np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    twice = np.zeros(len(every), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    chosen = twice[: len(hashes)] == repeated
    settled = _unpacked(dealt[dealt["kind"] == SETTLED])
    hashes, rows = np.concatenate((hashes[chosen], settled[0])), np.concatenate((rows[chosen], settled[1]))
    return pd.DataFrame(_packed(SETTLED, rows % parts, parts, hashes, rows), columns=["part", "kind", "hashes", "rows"])


def _by_row(dealt: pd.DataFrame, name: str) -> pd.DataFrame:
    hashes, rows = _unpacked(dealt)
    order = np.argsort(rows, kind="stable")
    own, starts = np.unique(rows[order], return_index=True)
    return pd.DataFrame({"row": own, name: [np.unique(x).tobytes() for x in np.split(hashes[order], starts[1:])]})


def _found(texts: DataFrame, keys: Keys, name: str, repeated: bool) -> DataFrame:
    """``(row, name)``: per row, its hashes that occur more than once in all texts, or those that do not."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.mapInArrow(lambda batches: _deal(batches, keys, parts, repeated), DEALT)
        .groupBy("part").applyInPandas(lambda dealt: _counted(dealt, parts, repeated), DEALT)
        .groupBy("part").applyInPandas(lambda dealt: _by_row(dealt, name), f"row long, {name} binary")
        .hint("merge")  # grows with the corpus, so it is never broadcast
    )


def _without_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, single = batch.column("found").to_pylist(), batch.column("single").to_pylist()
        totals, removed, kept = [], [], []
        for words in scan_words(batch.column("text")):
            own = slice(words.first, words.first + len(words.bounds) - 1)
            hashes = words.window_hashes(window)
            gone = _covered(_around_hits(words, found[own], window) & ~_within(words, hashes, single[own]), window, len(words.hashes))
            for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                text = (batch.column("text")[words.first + k].as_py() or b"").split()
                totals.append(len(text))
                removed.append(int(gone[a:b].sum()))
                kept.append(b" ".join(w for w, g in zip(text, gone[a:b]) if not g) if removed[-1] else b" ".join(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """``(id, n_words, n_removed, text)`` per row of ``docs``, without words in repeated passages.

    A word goes if any ``window`` consecutive words around it, in one text, occur again
    anywhere, in another text or in the same. All copies go, the first included. Words
    are compared as they are. ``text`` has the words left, joined by one space; it is
    empty for a null text. ``window + 1`` must be a multiple of ``BLOCK``.

    Equal rows are copies of each other like any others, and so lose what they share.
    Ids play no part and may be null or repeated; other columns are ignored.
    """
    if (window + 1) % BLOCK or window < 2 * BLOCK - 1:
        raise ValueError(f"window + 1 must be a multiple of {BLOCK} and at least {2 * BLOCK}")
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
        F.xxhash64(id_col, text_col).alias("row"),
    )
    hits = stored(_found(texts, lambda words, _: _blocks(words, window), "found", repeated=True), "repeated-blocks")
    hits = hits.hint("merge")
    singles = _found(texts.join(hits, "row"), lambda words, found: _windows(words, found, window), "single", repeated=False)
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        texts.join(hits, "row", "left").join(singles, "row", "left")
        .mapInArrow(lambda batches: _without_repeats(batches, window), f"id {kind}, n_words long, n_removed long, kept binary")
        .select("id", "n_words", "n_removed", F.col("kept").cast("string").alias("text"))
    )

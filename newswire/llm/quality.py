"""Quality rules: how far a text's characters and common words are from its language's.

Each text gives two histograms, of character classes and of common words. Their sums by
language are the references. A text is rejected when the Jensen-Shannon distance of
either histogram to the reference exceeds a limit. Short texts give unsteady histograms:
each test applies from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newswire.llm.storage import stored
from newswire.llm.words import SPACES, scan_words

SYMBOLS = b"#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not are this from or an at "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine auch es "
    "le la les et des en un une du dans que qui est par pour au sur pas ne se "
    "el los las y del por con una para como más su al lo sus o"
).split()

LOWER, UPPER, DIGIT, POINT, SYMBOL, OTHER, SPACE, INNER = range(8)


def _classes() -> np.ndarray:
    """Class of each byte. Characters beyond ASCII count once, by their first byte."""
    kinds = np.full(256, POINT)
    kinds[97:123], kinds[65:91], kinds[48:58] = LOWER, UPPER, DIGIT
    kinds[list(SYMBOLS)], kinds[list(SPACES)] = SYMBOL, SPACE
    kinds[128:192], kinds[192:] = INNER, OTHER
    return kinds


def _repeat_words(words, owner: np.ndarray) -> np.ndarray:
    """Per text, the words in three-word windows that the text holds twice or more."""
    inside = words.window_starts(3)
    starts = np.flatnonzero(inside)
    keys = words.window_hashes(3)[inside] + owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = starts[counts[inverse] > 1]
    covered = np.zeros(len(words.hashes), dtype=bool)
    for step in range(3):
        covered[again + step] = True
    return np.bincount(owner[covered], minlength=len(words.bounds) - 1)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = _classes()
    common = next(scan_words(pa.array([" ".join(dict.fromkeys(COMMON_WORDS)).encode()]))).hashes
    order = np.argsort(common)
    for batch in batches:
        columns = [[] for _ in range(7)]
        text = batch.column("text")
        # Windows repeat in the same spelling only; common words count in any.
        for words, lowered in zip(scan_words(text), scan_words(text, lower_ascii=True)):
            texts, owner = len(words.bounds) - 1, np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            own = text.slice(words.first, texts).to_pylist()
            edges = np.cumsum([0] + [len(t or b"") for t in own])
            chars = np.bincount(np.repeat(np.arange(texts) * 8, np.diff(edges)) + kinds[words.data], minlength=8 * texts).reshape(-1, 8)
            place = np.minimum(np.searchsorted(common[order], lowered.hashes), len(common) - 1)
            known = np.where(common[order][place] == lowered.hashes, order[place] + 1, 0)
            size = len(common) + 1
            counts = np.bincount(owner * size + known, minlength=size * texts).reshape(-1, size)
            for column, values in zip(columns, (
                np.diff(words.bounds), chars[:, :SPACE].sum(1), chars[:, SYMBOL], [_repeated_lines(t or b"") for t in own],
                _repeat_words(words, owner), list(chars[:, :SPACE]), list(counts),
            )):
                column.extend(values)
        kinds_of = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("lang"), *(pa.array(c, t) for c, t in zip(columns, kinds_of))],
            ["id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars", "common"],
        )


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of equal length."""
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    shares = F.zip_with(F.transform(counts, lambda x: x / total(counts)), reference, lambda p, q: F.struct(p.alias("p"), q.alias("q")))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    divergence = F.aggregate(
        shares, F.lit(0.0), lambda a, s: a + (part(s.p, (s.p + s.q) / 2) + part(s.q, (s.p + s.q) / 2)) / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _reference(measured: DataFrame, name: str) -> DataFrame:
    """``(lang, name)``: the shares of each class in all texts of a language."""
    sums = measured.select("lang", F.posexplode(name)).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("pos", "n"))), lambda s: s.n)
    return sums.groupBy("lang").agg(listed.alias("n"), F.sum("n").alias("all")).select(
        "lang", F.transform("n", lambda x: F.try_divide(x, F.col("all"))).alias(f"{name}_shares")
    )


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    max_char_distance: float = 0.25, max_word_distance: float = 0.28, min_chars: int = 200, min_words: int = 100,
) -> DataFrame:
    """Measures and verdict per row of ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in repeated three-word windows),
    ``char_distance`` and ``word_distance`` to the language's reference. ``base_failed`` marks texts
    of under 50 words or with over half of their words repeated. ``kept`` is false for them
    and for texts beyond a distance limit; the distances count from ``min_chars`` characters
    and ``min_words`` words on.

    References cover all rows. Rows without a language share one. A null text has no
    words. Rows that repeat an id are judged one by one; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measured = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text")
        ).mapInArrow(
            _measure,
            f"id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, chars array<long>, common array<long>",
        ),
        "measures",
    )
    # One row per language. Read back, its size is known, so the planner sends it to all rows while it is small.
    references = stored(_reference(measured, "chars").alias("a").join(
        _reference(measured, "common").alias("b"), F.col("a.lang").eqNullSafe(F.col("b.lang"))
    ).select("a.lang", "chars_shares", "common_shares"), "references")
    judged = measured.alias("m").join(references.alias("r"), F.col("m.lang").eqNullSafe(F.col("r.lang"))).select(
        "m.*",
        F.when(F.col("word_chars") > 0, _distance(F.col("chars"), F.col("chars_shares"))).alias("char_distance"),
        F.when(F.col("n_words") > 0, _distance(F.col("common"), F.col("common_shares"))).alias("word_distance"),
    )
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("word_chars") >= min_chars) & (F.col("char_distance") > max_char_distance)
    far |= (F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)
    return judged.withColumn("base_failed", base).withColumn("kept", ~base & ~far).drop("lang", "chars", "common")

"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

1. Each text becomes its set of word shingles and a MinHash signature. Texts with
   equal sets form one class, which its smallest id represents from there on.
2. Signatures are cut into bands; representatives that agree on a band share a
   bucket. Buckets with the same members count once.
3. Inside a bucket, signatures are compared batch by batch. A pair is dropped as
   soon as the chance that it is similar enough falls below ``miss``. The pairs left
   over form groups; only these see the full shingle sets, once per text.
4. Pairs of a group are verified on the full sets. Connected components follow from
   the links found.

Both steps skip pairs that are already joined and give rows only for links that join
two parts, so a group of copies costs rows in proportion to its members. Large buckets
and groups are dealt out as pairs of blocks: no task holds more than two blocks, and no
pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.components import connected_components
from newswire.llm.storage import stored
from newswire.llm.words import Words, mix, scan_words

BAND_ROWS = 5
#: Texts hashed at a time: small enough for a chunk's shingles to stay in the processor's cache.
CHUNK_BYTES = 1 << 18


def band_count(percent: int, miss: float) -> int:
    """Bands needed for two sets at the threshold to share none with a chance of at most ``miss``."""
    return ceil(log(miss) / log(1 - (percent / 100) ** BAND_ROWS))


def fewest_matches(percent: int, compared: int, miss: float) -> int:
    """The fewest equal values among ``compared`` that leave a pair in the race.

    Under a uniform prior the similarity after ``m`` matches in ``n`` is Beta(m + 1, n - m + 1)
    distributed. Its upper tail at ``t`` equals the chance of at most ``m`` successes
    in ``n + 1`` trials of chance ``t``.
    """
    t, n, tail = percent / 100, compared + 1, 0.0
    for m in range(compared + 1):
        tail += comb(n, m) * t**m * (1 - t) ** (n - m)
        if tail >= miss:
            return m
    return compared


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the hashes of its shingles with repeats; a shorter text is one shingle of all its words in order."""
    lengths = np.minimum(np.diff(words.bounds), size).tolist()
    windows = {n: words.window_hashes(n) for n in set(lengths) - {0}}
    for a, b, n in zip(words.bounds[:-1], words.bounds[1:], lengths):
        yield windows[n][a : b - n + 1] if n else words.hashes[:0]


def _sign(batches: Iterator[pa.RecordBatch], size: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """``(id, n_shingles, set_key, signature)`` per row."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = rng.integers(0, 2**63, hashes, dtype=np.uint64)
    for batch in batches:
        counts, keys, signatures = [], [], []
        for words in scan_words(batch.column(1), CHUNK_BYTES, lower_ascii=True):
            sets = [np.unique(s) for s in shingle_sets(words, size)]
            lengths = np.array([len(s) for s in sets])
            full = np.flatnonzero(lengths)
            signed = np.zeros((len(sets), hashes), np.uint32)
            if len(full):
                together = np.concatenate(sets)
                starts = np.concatenate(([0], np.cumsum(lengths[full])[:-1]))
                for k in range(hashes):
                    signed[full, k] = np.minimum.reduceat(together * factors[k] + terms[k], starts) >> np.uint64(32)
                sums = np.add.reduceat(together, starts), np.add.reduceat(mix(together), starts)
                pairs = iter(np.stack(sums, 1))
            counts += lengths.tolist()
            keys += [next(pairs).tobytes() if n else None for n in lengths]
            signatures += [s.tobytes() if n else None for s, n in zip(signed, lengths)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "set_key", "signature"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``(id, shingles)`` per row: the sorted distinct shingle hashes as bytes."""
    for batch in batches:
        sets = [
            np.unique(s).tobytes()
            for words in scan_words(batch.column(1), CHUNK_BYTES, lower_ascii=True)
            for s in shingle_sets(words, size)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _joined(members: pd.DataFrame, percent: int, miss: float, verify: bool, batch: int = 24) -> pd.DataFrame:
    """Links that join the parts of one group, or of two of its blocks.

    Takes ``id`` and ``signature``, to verify also ``shingles``. Each member is compared
    with the earlier ones that it is not yet joined to, the most alike first.
    """
    ids = members["id"].to_numpy()
    signatures = np.stack([np.frombuffer(s, np.uint32) for s in members["signature"]])
    alike = _overlap_test(members["shingles"], percent) if verify else lambda i, others: np.ones(len(others), bool)
    steps = [*range(batch, signatures.shape[1], batch), signatures.shape[1]]
    floors = [fewest_matches(percent, n, miss) for n in steps]
    part = np.arange(len(ids))
    links = []
    for i in range(1, len(ids)):
        rest = np.flatnonzero(part[:i] != part[i])
        equal, begin = np.zeros(len(rest), np.int64), 0
        for stop, floor in zip(steps, floors):
            equal += (signatures[rest, begin:stop] == signatures[i, begin:stop]).sum(1)
            rest, equal, begin = rest[equal >= floor], equal[equal >= floor], stop
        rest = rest[np.argsort(-equal, kind="stable")]
        while len(rest):
            tried, rest = rest[:64], rest[64:]
            for j in tried[alike(i, tried)]:
                if part[j] != part[i]:
                    links.append((ids[i], ids[j]))
                    part[part == part[j]] = part[i]
            rest = rest[part[rest] != part[i]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _overlap_test(shingles: pd.Series, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which of some members share ``percent`` of the union of full sets with member ``i``."""
    sizes = shingles.str.len().to_numpy() // 8
    numbers = np.unique(np.frombuffer(b"".join(shingles), np.uint64), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    marks = np.zeros(numbers.max() + 1, dtype=bool)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        marks[sets[i]] = True
        shared = np.array([np.count_nonzero(marks[sets[j]]) for j in others])
        marks[sets[i]] = False
        return 100 * shared >= percent * (sizes[others] + sizes[i] - shared)

    return alike


def _in_blocks(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``(key, i, j, id)``: the members of each group once for every pair of ``blocks`` they are in."""
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    return (
        members.select(key, "id")
        .join(groups.select(key, F.ceil("blocks").cast("int").alias("blocks")), key)
        .select(key, "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id")
    )


def _buckets(signed: DataFrame, bands: int, block_rows: int) -> DataFrame:
    """``(bucket, i, j, id)``: who shares a band with whom, equal buckets once."""
    width = 4 * BAND_ROWS
    band = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda k: F.xxhash64(k, F.substring(F.col("signature"), k * width + 1, F.lit(width))),
    )
    members = signed.select("id", F.explode(band).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.sum(F.hash("id")).alias("y")
    )
    buckets = buckets.where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"))
    return _in_blocks(members, buckets.withColumn("blocks", F.col("n") / block_rows), "bucket")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, shingle: int = 5,
    miss: float = 1e-6, block_rows: int = 4000, block_shingles: int = 2_000_000,
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per row of ``docs``; ``id_col`` is a long.

    Two texts are linked when their shingle sets overlap by ``percent`` or more of
    their union. ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the row that bears it. ``miss`` is the chance to lose one pair that lies
    right at the threshold, in banding and again in pruning. ``block_rows`` and
    ``block_shingles`` bound what one task compares at a time.

    A text without words has no shingles and is linked with nothing. A row without
    id is linked with nothing, has no component and is kept. Rows that repeat an id
    are one document and get one verdict. Other columns play no part.
    """
    bands = band_count(percent, miss)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(
        source.mapInArrow(
            lambda batches: _sign(batches, shingle, bands * BAND_ROWS),
            "id long, n_shingles long, set_key binary, signature binary",
        ),
        "signatures",
    )
    classes = signed.where("id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))
    first = stored(
        signed.join(classes, (F.col("id") == F.col("first_id")) & (signed.set_key == classes.set_key), "left_semi"),
        "first-copies",
    )
    similar = (
        _buckets(first, bands, block_rows)
        .join(first.select("id", "signature"), "id")
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda members: _joined(members, percent, miss, verify=False), "a long, b long")
    )
    grouped = stored(connected_components(similar, "a", "b").join(first, "id"), "similar")
    weight = F.sum("n_shingles") / block_shingles + F.count("*") / block_rows
    dealt = _in_blocks(grouped, grouped.groupBy("component").agg(weight.alias("blocks")), "component")
    # The ids grow with the corpus, so they are never broadcast, however few a small run has.
    sets = source.join(grouped.select("id").distinct().hint("merge"), "id", "left_semi").mapInArrow(
        lambda batches: _full_sets(batches, shingle), "id long, shingles binary"
    )
    links = (
        dealt.join(grouped.select("id", "signature").join(sets, "id"), "id")
        .groupBy("component", "i", "j")
        .applyInPandas(lambda members: _joined(members, percent, miss, verify=True), "a long, b long")
    )
    copies = signed.join(classes, "set_key").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    found = connected_components(links.union(copies), "a", "b").withColumnRenamed("component", "component_id")
    component = F.coalesce("component_id", "id")
    return signed.join(found, "id", "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )

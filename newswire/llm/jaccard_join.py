"""All texts whose word shingles overlap enough, by an exact join in the space of Jaccard distances.

The distance of two sets is 1 less their share of common shingles. Unrelated texts are at distance 1
from everything, so no pivot text could divide them. They are told apart first:

1. The range of shingle hashes is cut into more slices than two linked sets can have differing
   shingles. Linked sets therefore agree on a whole slice, and only sets that do are in one region.
2. Within a region distances vary. Pivots divide it: every text belongs to the cell of its nearest
   pivot, and by the triangle inequality only texts within a window of the cell can have a link
   into it. These are copied to the cell, which is joined in the same way.

A region too large for one task is divided by Spark along the same lines. What links to the
pivots there makes up one part already, so only the texts left over are compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.bit_map import bit_map, may_hold
from newswire.llm.components import connected_components
from newswire.llm.near_duplicates import shingle_sets
from newswire.llm.storage import stored
from newswire.llm.words import mix, scan_words

#: Texts hashed at a time.
CHUNK_BYTES = 1 << 18
#: Slices are compared in 1024 shares of the hash range, and sent there about half a million at a time.
SHARE_BITS, PACKED_SLICES = 10, 1 << 19
PIVOTS = 6
_ROUNDING = 1e-9


def size_steps(percent: int, largest: int) -> np.ndarray:
    """First set size of each step; sets that may be linked are on the same or on neighbouring steps."""
    steps = [1, 2]
    while steps[-1] <= largest:
        steps.append(max(steps[-1] + 1, 100 * (steps[-1] - 1) // percent + 1))
    steps.append(max(steps[-1] + 1, 100 * (steps[-1] - 1) // percent + 1))
    steps.append(max(steps[-1] + 1, 100 * (steps[-1] - 1) // percent + 1))
    return np.array(steps)


def slices(percent: int, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per step, in how many slices to cut the sets, and how many of them may be empty.

    Two linked sets below the next step differ in at most ``differing`` shingles. They agree on
    all other slices, of which there is one more than may be empty.
    """
    numbers, empty = [], []
    for at, stop in enumerate(steps[1:]):
        differing = 2 * (int(stop) - 1) * (100 - percent) // (100 + percent)
        expected = (differing + 1) * exp(-int(steps[max(0, at - 1)]) / (differing + 1))
        empty.append(ceil(expected + 2 * sqrt(expected)))
        numbers.append(differing + 1 + empty[-1])
    return np.array(numbers), np.array(empty)


def _slice_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(set, key)``: sets that may be linked have a key in common."""
    sizes = np.array([len(s) for s in sets])
    steps = size_steps(percent, int(sizes.max(initial=1)))
    numbers, empty = slices(percent, steps)
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    owners, keys, sparse = [], [], np.zeros(len(sets), bool)
    for shift in (0, 1):
        step = np.searchsorted(steps, sizes, side="right") - 1 + shift
        number = numbers[step].astype(np.uint64)
        place = (hashes >> np.uint64(32)) * number[owner] >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))))
        label = mix(place[begins] + (step[owner[begins]].astype(np.uint64) << np.uint64(40)))
        owners.append(owner[begins])
        keys.append(mix(np.add.reduceat(mix(hashes), begins) + label))
        sparse |= numbers[step] - np.bincount(owners[-1], minlength=len(sets)) > empty[step]
    # Sets with many empty slices may agree on these alone. Such sets share one of their first shingles.
    for i in np.flatnonzero(sparse & (sizes > 0)):
        first = sets[i][: sizes[i] + percent * -sizes[i] // 100 + 1]
        owners.append(np.full(len(first), i))
        keys.append(first)
    return np.concatenate(owners), np.concatenate(keys)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``(id, n_shingles, set_key, set_id)`` per row; equal sets have equal keys, others hardly ever."""
    for batch in batches:
        at = 0
        for words in scan_words(batch.column(1), CHUNK_BYTES, lower_ascii=True):
            sets = [np.unique(s) for s in shingle_sets(words, size)]
            sums = _sums(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([pair.tobytes() if len(s) else None for pair, s in zip(sums, sets)], pa.binary()),
                    pa.array(_set_ids(sums).astype(np.int64)),
                ],
                ["id", "n_shingles", "set_key", "set_id"],
            )
            at += len(sets)


def _sums(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64)


def _set_ids(sums: np.ndarray) -> np.ndarray:
    """A short number per set. Two sets that share one are compared in one region, which changes no result."""
    return (mix(sums[:, 0] ^ mix(sums[:, 1])) >> np.uint64(32)).astype(np.uint32)


def _deal_slices(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``(share, slices, sets)``: the slices of all sets and whose they are, dealt out by hash and packed as bytes."""
    for batch in batches:
        keys, owners, waiting = [], [], 0
        for words in scan_words(batch.column(0), CHUNK_BYTES, lower_ascii=True):
            sets = [u for s in shingle_sets(words, size) if len(u := np.unique(s))]
            if sets:
                found, key = _slice_keys(sets, percent)
                keys.append(key)
                owners.append(_set_ids(_sums(sets))[found])
                waiting += len(key)
            if waiting >= PACKED_SLICES:
                yield _packed(np.concatenate(keys), np.concatenate(owners))
                keys, owners, waiting = [], [], 0
        if waiting:
            yield _packed(np.concatenate(keys), np.concatenate(owners))


def _packed(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    shares, begins = np.unique(keys >> np.uint64(64 - SHARE_BITS), return_index=True)
    ends = np.append(begins[1:], len(keys))
    pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(shares.astype(np.int32)), pack(keys), pack(owners)], ["share", "slices", "sets"])


def _meet(packed: pd.DataFrame) -> pd.DataFrame:
    """``(set_id, low)``: each set with the lowest one that it has a slice in common with, per slice."""
    keys = np.frombuffer(b"".join(packed["slices"]), np.uint64)
    owners = np.frombuffer(b"".join(packed["sets"]), np.uint32)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order].astype(np.uint64)
    begins = np.concatenate(([True], keys[1:] != keys[:-1]))
    lows = np.minimum.reduceat(owners, np.flatnonzero(begins))[np.cumsum(begins) - 1]
    # Copies of a set have one number, so they do not meet here.
    pairs = np.unique((owners << np.uint64(32) | lows)[owners != lows])
    return pd.DataFrame({"set_id": (pairs >> np.uint64(32)).astype(np.int64), "low": (pairs & np.uint64(2**32 - 1)).astype(np.int64)})


def _sets(texts: pd.Series, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    column = pa.array(texts, pa.binary())
    return [np.unique(s) for words in scan_words(column, CHUNK_BYTES, lower_ascii=True) for s in shingle_sets(words, size)]


def _numbered(sets: list[np.ndarray]) -> np.ndarray:
    """The hashes of all sets end to end, as small numbers; equal hashes have equal ones. Empties ``sets`` to save memory."""
    hashes = np.concatenate(sets)
    sets.clear()
    order = np.argsort(hashes)
    hashes = hashes[order]
    numbers = np.zeros(len(hashes), np.int32)
    numbers[order[1:]] = np.cumsum(hashes[1:] != hashes[:-1], dtype=np.int32)
    return numbers


class _Region:
    """Texts in the memory of one task, and what has been linked among them."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.percent, self.window = ids, percent, 1 - percent / 100
        self.sizes = np.array([len(s) for s in sets])
        numbers = _numbered(sets)
        self.sets = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(numbers) + 1, bool)
        self.part = np.arange(len(ids))
        self.links = []

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        self.marks[self.sets[i]] = True
        found = np.array([np.count_nonzero(self.marks[self.sets[j]]) for j in others], np.int64)
        self.marks[self.sets[i]] = False
        return found

    def distances(self, i: int, others: np.ndarray) -> np.ndarray:
        """Distances from text ``i``; texts close enough are linked to it."""
        shared = self.shared(i, others)
        union = np.maximum(self.sizes[others] + self.sizes[i] - shared, 1)
        for j in others[100 * shared >= self.percent * union]:
            if self.part[j] != self.part[i]:
                self.links.append((self.ids[i], self.ids[j]))
                self.part[self.part == self.part[j]] = self.part[i]
        return 1 - shared / union

    def compare(self, i: int, others: np.ndarray) -> None:
        """Link text ``i`` to every part among ``others`` that it has a link to."""
        low, high = np.minimum(self.sizes[others], self.sizes[i]), np.maximum(self.sizes[others], self.sizes[i])
        others = others[100 * low >= self.percent * high]
        while len(others := others[self.part[others] != self.part[i]]):
            self.distances(i, others[:64])
            others = others[64:]

    def join(self, own: np.ndarray, near: np.ndarray) -> None:
        """Find what links each text of ``own`` to those ``near`` it; ``own`` is part of ``near``."""
        pivots, own = own[:PIVOTS], own[PIVOTS:]
        if not len(own):
            for i in pivots:
                self.compare(i, near)
            return
        away = np.stack([self.distances(i, near) for i in pivots])
        nearest, place = away.min(0), np.full(len(self.ids), -1)
        place[near] = np.arange(len(near))
        cell = away.argmin(0)[place[own]]
        for k in range(len(pivots)):
            inside = own[cell == k]
            around = away[k] <= nearest + 2 * self.window + _ROUNDING
            if 2 * around.sum() <= len(near):
                self.join(inside, near[around])
                continue
            for i in inside:
                other = np.flatnonzero(self.part[near] != self.part[i])
                reach = np.abs(away[:, other] - away[:, place[i], None]).max(0) <= self.window + _ROUNDING
                self.compare(i, near[other[reach]])


def _joined(members: pd.DataFrame, percent: int, shingle: int) -> pd.DataFrame:
    """Links that join the parts of one region; members that are not ``own`` need no links to each other."""
    members = members.sort_values("own", ascending=False).drop_duplicates(["id", "text"])
    region = _Region(members["id"].to_numpy(), _sets(members["text"], shingle), percent)
    everyone = np.arange(len(members))
    region.join(everyone[members["own"].to_numpy()], everyone)
    return pd.DataFrame(region.links, columns=["a", "b"], dtype="int64")


def _to_pivots(members: pd.DataFrame, pivots: pd.DataFrame, shingle: int) -> pd.DataFrame:
    """Distance of each member from its region's pivots, in the order of their ids."""
    pivots = pivots.sort_values("id")
    sets, rows = _sets(pivots["text"], shingle), []
    for own in _sets(members["text"], shingle):
        shared = [len(np.intersect1d(own, s, assume_unique=True)) for s in sets]
        rows.append([1 - n / max(len(own) + len(s) - n, 1) for n, s in zip(shared, sets)])
    lists = lambda values: pd.Series(values, members.index, dtype=object)
    return members[["component", "id", "n_shingles"]].assign(
        away=lists(rows), pivots=lists([pivots["id"].tolist()] * len(rows))
    )


def _divided(members: DataFrame, percent: int, shingle: int, block_shingles: int) -> tuple[DataFrame, DataFrame]:
    """Links to the pivots of large regions, and the cells that are left to join.

    ``members`` has ``(component, id, n_shingles, text, blocks)``. A cell holds the texts nearest to
    its pivot that did not become part of the region's largest part, as ``own``, and all texts
    within the window. Both are dealt out in blocks, each pair of blocks being one ``cell``.
    """
    window = 1 - percent / 100
    first = Window.partitionBy("component").orderBy(F.xxhash64("id"), "id")
    pivots = members.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= PIVOTS)
    salted = members.withColumn("salt", F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")))
    copies = pivots.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    measured = stored(
        salted.groupBy("component", "salt").cogroup(copies.groupBy("component", "salt")).applyInPandas(
            lambda rows, pivots: _to_pivots(rows, pivots, shingle),
            "component long, id long, n_shingles long, away array<double>, pivots array<long>"
        ),
        "pivot-distances",
    )
    close = F.filter(F.arrays_zip("pivots", "away"), lambda p: p.away <= window + _ROUNDING)
    links = measured.select(F.col("id").alias("a"), F.explode(close).alias("p")).select("a", F.col("p.pivots").alias("b"))
    labels = connected_components(links, "a", "b").withColumnRenamed("component", "label")
    labelled = measured.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    largest = labelled.groupBy("component", "label").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest")
    )
    labelled = labelled.join(largest, "component").withColumn("own", F.col("label") != F.col("largest"))
    nearest = F.array_min("away")
    own = labelled.where("own").withColumn("pivot", F.array_position("away", nearest).cast("int") - 1)
    near = labelled.select("*", F.posexplode("away").alias("pivot", "d")).where(F.col("d") <= nearest + 2 * window + _ROUNDING)
    blocks = lambda rows, name: rows.groupBy("component", "pivot").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias(name))
    cells = blocks(own, "own_blocks").join(blocks(near, "near_blocks"), ["component", "pivot"])

    def dealt(rows: DataFrame, mine: str, other: str, is_own: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id", F.lit(3)), F.col(mine)).alias(mine)
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        found = rows.select("component", "pivot", "id").join(cells, ["component", "pivot"])
        return found.select("component", "pivot", "id", block, copies).select(
            F.xxhash64("component", "pivot", "own_blocks", "near_blocks").alias("cell"), "component", "id", F.lit(is_own).alias("own")
        )

    return links, dealt(own, "own_blocks", "near_blocks", True).union(dealt(near, "near_blocks", "own_blocks", False))


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, shingle: int = 5,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """``(id, n_shingles, component_id)`` per row of ``docs``; ``id_col`` is a long.

    Two texts are linked when their sets of ``shingle`` consecutive words overlap by ``percent`` or more of
    their union; a shorter text is one shingle. No link is missed. ``component_id`` is the smallest id
    that links lead to. ``block_shingles`` bounds what one task holds at a time.

    A text without words has no shingles and is linked with nothing, as is a row without id, whose
    component is null. Rows that repeat an id are one document. Other columns play no part.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = stored(
        source.mapInArrow(lambda batches: _describe(batches, shingle), "id long, n_shingles long, set_key binary, set_id long"),
        "sets",
    )
    sets = described.where("id is not null and n_shingles > 0")
    dealt = source.where("id is not null").select("text").mapInArrow(
        lambda batches: _deal_slices(batches, shingle, percent), "share int, slices binary, sets binary"
    )
    met = connected_components(dealt.groupBy("share").applyInPandas(_meet, "set_id long, low long"), "set_id", "low")
    classes = sets.groupBy("set_key").agg(*(F.min(c).alias(c) for c in ("id", "set_id", "n_shingles")))
    grouped = stored(classes.join(met.withColumnRenamed("id", "set_id"), "set_id").select("component", "id", "n_shingles"), "grouped")
    wanted = broadcast(bit_map(grouped.select(F.xxhash64("id"))))
    may_be_wanted = F.pandas_udf(lambda hashes: pd.Series(may_hold(wanted.value, hashes.to_numpy().view(np.uint64))), "boolean")
    weights = grouped.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    # The ids grow with the corpus, so they are never broadcast, however few a small run has.
    sized = stored(
        grouped.join(weights, "component").hint("merge").join(source.where(may_be_wanted(F.xxhash64("id"))), "id"), "grouped-texts"
    )
    joined = lambda rows: _joined(rows, percent, shingle)
    whole = sized.where("blocks = 1").select("component", "id", "text", F.lit(True).alias("own"))
    links = whole.groupBy("component").applyInPandas(joined, "a long, b long")
    large = sized.where("blocks > 1")
    if not large.isEmpty():
        to_pivots, cells = _divided(large, percent, shingle, block_shingles)
        parts = cells.join(large.select("id", "text"), "id").groupBy("component", "cell")
        links = links.union(to_pivots).union(parts.applyInPandas(joined, "a long, b long"))
    copies = described.join(classes.select("set_key", F.col("id").alias("b")), "set_key").select(F.col("id").alias("a"), "b")
    found = connected_components(links.union(copies), "a", "b")
    return described.join(found, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )

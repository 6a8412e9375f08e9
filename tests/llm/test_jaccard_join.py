"""The exact Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from newswire.llm import jaccard_join as jj
from tests.llm.test_near_duplicates import brute_force, mutated

SCHEMA = "text string, doc_id long, component string"


def families(seed: int, copies: int) -> list[str]:
    """Texts in families of all degrees of likeness, some linked only through others."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for length in (8, 30, 80, 400):
        words = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            texts.append(mutated(rng, words, rng.randrange(1 + length // 30)))
            # The family drifts on, so its ends are no longer alike.
            words = texts[-1].split() if rng.random() < 0.3 else words
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))) for _ in range(80)]
    return texts + [texts[0], texts[0].upper(), None, "", " \n", "one two", "ONE  two", "two one", "a b c d", "d c b a"]


@pytest.mark.parametrize(("percent", "block_shingles"), [(80, 2_000_000), (85, 700)])
def test_components_equal_those_of_all_pairs(spark, percent, block_shingles):
    texts = families(percent, 30)
    rows = list(zip(random.Random(1).sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(t, i, "clash") for i, t in rows] + [("one two", None, "x")], SCHEMA)
    found = jj.similar_texts(docs, percent=percent, block_shingles=block_shingles).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, percent) | {None: (1, None)}
    assert len(found) == len(rows) + 1


@pytest.mark.parametrize("percent", [70, 85, 95])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 40), 90, 300, 2000]:
        for _ in range(20):
            whole = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            differing = size * (100 - percent) // 100
            left = rng.integers(0, differing + 1)
            cut = rng.permutation(whole)
            sets = [np.sort(cut[left:]), np.sort(np.delete(cut, np.s_[left:differing]))]
            owners, keys = jj._slice_keys(sets, percent)
            assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_repeated_rows_and_empty_tables(spark):
    rows = [("a b c d e f", 3, None)] * 3 + [("a b c d e f", 1, None), ("other words", 3, None)]
    found = jj.similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1), (3, 1, 1), (3, 2, 1), (3, 2, 1), (3, 2, 1)]
    assert jj.similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_region_needs_little_memory_for_its_shingles():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**64, 10_000, dtype=np.uint64)) for _ in range(100)]
    shingles, same = sum(map(len, sets)), sets[0]
    sets.append(same.copy())
    tracemalloc.start()
    region = jj._Region(np.arange(101), sets, 85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * shingles
    assert region.shared(0, np.array([1, 100])).tolist() == [0, len(same)]


def test_sets_meet_once_per_pair_and_copies_do_not():
    rng = np.random.default_rng(4)
    slices = rng.integers(0, 2**64, 500, dtype=np.uint64)
    pack = lambda owner, keys: (keys.tobytes(), np.full(len(keys), owner, np.uint32).tobytes())
    rows = [pack(7, slices), pack(7, slices), pack(4_000_000_000, slices[:400]), pack(9, slices[400:] + np.uint64(1))]
    met = jj._meet(pd.DataFrame(rows, columns=["slices", "sets"]))
    assert met.to_numpy().tolist() == [[4_000_000_000, 7]]

"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from newswire.llm import near_duplicates as nd
from newswire.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent):
    """id -> (set size, component), by comparing every pair."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    order = sorted(sets)
    for x, a in enumerate(order):
        for b in order[x + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def mutated(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("percent", "block_rows"), [(80, 4000), (85, 10)])
def test_groups_equal_those_of_all_pairs(spark, percent, block_rows):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(60)]
    for base in range(6):
        words = texts[base].split()
        texts += [mutated(rng, words, rng.randrange(5)) for _ in range(25)]
    texts += [texts[0], texts[0].upper(), texts[0].replace(" ", "\n\t"), None, "", " \n", "one two", "ONE  two", "one", "é a b c d"]
    texts += ["dog bites man", "man bites dog", "Dog bites\nman", "a b c d", "d c b a", "two one"]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(t, i, "z") for i, t in rows], "text string, doc_id long, component_id string")
    got = {r.id: r for r in nd.near_duplicates(docs, percent=percent, block_rows=block_rows).collect()}
    want = brute_force(rows, percent)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (7, "a b c")], "doc_id long, text string")
    got = sorted((tuple(r) for r in nd.near_duplicates(docs).collect()), key=repr)
    assert got == [(4, 1, 4, True)] * 2 + [(7, 1, 4, False)] + [(None, 1, None, True)] * 2
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    for compared in (24, 48, 120):
        floor = nd.fewest_matches(85, compared, 1e-6)
        assert 0 < floor < 0.85 * compared
    assert (1 - 0.85**nd.BAND_ROWS) ** nd.band_count(85, 1e-6) <= 1e-6


def test_components_of_a_long_chain_and_a_star(spark):
    chain = list(range(200))
    random.Random(3).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (None, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.id: r.component for r in found} == dict.fromkeys(range(200), 0) | dict.fromkeys(range(1000, 1300), 1000)

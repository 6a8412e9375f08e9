"""Mixing against step-by-step resharing and running sums in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from newswire.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop at ``most`` times the size, reshare the excess until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("whole", [False, True])
def test_every_source_meets_its_target(spark, whole):
    rng = random.Random(5)
    sources = ["a", "B", "é", None, "tiny", "z", "empty"]
    rows = [(i, rng.choices(sources, (50, 5, 5, 10, 1, 5, 0))[0], " ".join(["w"] * rng.randrange(40))) for i in range(3000)]
    rows += [(5000, "empty", None), (5001, "empty", " \n"), (5002, None, "x " * 900)]
    docs = spark.createDataFrame([(s, t, i, 1.5) for i, s, t in rows], "source string, text string, doc_id long, size double")
    got = {r.id: r for r in mix_sources(docs, whole=whole).collect()}
    assert len(got) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, s, t in rows:
        n = len((t or "").split())
        assert got[i].size == n and 0 <= got[i].taken <= 3 * n
        sizes[s] += n
        taken[s] += got[i].taken
        largest[s] = max(largest[s], n)
    want = targets(sizes)
    for i, s, _ in rows:
        assert got[i].source_size == sizes[s] and got[i].target == pytest.approx(want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= (largest[s] / 2 + 1 if whole else 0.5)
    assert got == {r.id: r for r in mix_sources(docs.repartition(7), whole=whole).collect()}


def test_missing_ids_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a", "x y")] * 2 + [(1, "a", "x y")] * 3, "doc_id long, source string, text string")
    got = mix_sources(docs).collect()
    assert len(got) == 5 and sum(r.taken for r in got) == 10
    assert mix_sources(docs.limit(0)).count() == 0


def test_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    plan = mix_sources(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

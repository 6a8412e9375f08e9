"""The toxicity model on invented texts; the insults are made up for this test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from newswire.llm.toxicity import kernel, pieces_of, score_toxicity, train_toxicity


def test_kernel_equals_a_sum_over_subsequences():
    from itertools import combinations

    def plain(a, b):
        spans = lambda s: [("".join(s[i] for i in c), c[-1] - c[0] + 1) for c in combinations(range(len(s)), 3)]
        return sum(0.7 ** (m + n) for x, m in spans(a) for y, n in spans(b) if x == y)

    words, others = ["blorfnik", "b.lorf", "abc", "aaaa"], ["blorf", "cab", "aaa"]
    got = kernel(words, others)
    for i, a in enumerate(words):
        assert kernel(words)[i, 0] == pytest.approx(plain(a, a), rel=1e-4)
        for j, b in enumerate(others):
            assert got[i, j] == pytest.approx(plain(a, b), rel=1e-4, abs=1e-7)


def test_learns_insults_and_finds_disguised_ones(spark):
    rng = random.Random(6)
    usual = [f"{a}{b}{c}" for a in ("ta", "mi", "ro", "len") for b in ("der", "so", "vin") for c in ("", "ga", "ket")]
    rows = []
    for i in range(600):
        words, bad = rng.choices(usual, k=rng.randrange(5, 60)), i % 5 == 0
        if bad:
            words.insert(rng.randrange(len(words)), rng.choice(["blorfnik", "zwackel", "quumpf"]))
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    got = {r.id: r.score for r in score_toxicity(table, model).collect()}
    assert sum((got[i] >= 0.5) == bool(t) for i, _, t in rows) >= 595
    odd = ["You BLORFNIK!", "b-l.o*r-f_nik", "q u u m p f", "zwacckel", None, "", "ab", "tader " * 40_000, "x" * 5000 + "zwackel"]
    scores = model.score(odd)
    assert (scores[:4] > 0.5).all() and (scores[4:8] < 0.5).all() and 0 <= scores[8] <= 1
    assert score_toxicity(table.limit(0), model).count() == 0
    nothing = train_toxicity(table.limit(0).select("doc_id", "text"), table.limit(0))
    assert 0 <= nothing.score(["any"])[0] <= 1


def test_every_telling_word_counts_however_many_there_are(spark):
    rng = random.Random(8)
    usual = [f"{a}{b}" for a in ("ta", "mi", "ro", "len", "su") for b in ("der", "so", "vin", "ket")]
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxyzaeiou", k=9)) for _ in range(40)]
    rows = []
    for i in range(1600):
        words = rng.choices(usual, k=20)
        rows.append((i, " ".join([*words, insults[i // 4 % 40]] if i % 4 == 0 else words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert (model.score([f"tader {w} miso" for w in insults]) >= 0.5).all()
    assert (model.score([f"{w} miso" for w in usual]) < 0.5).all()


def test_the_kernel_machine_judges_every_word(spark):
    rng = random.Random(9)
    usual = [f"{a}{b}{c}" for a in ("ta", "mi", "ro", "len", "su") for b in ("der", "so", "vin", "ket") for c in ("", "ga")]
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxyzaeiou", k=9)) for _ in range(20)]
    rows = [(i, " ".join(rng.choices(usual, k=20) + [insults[i // 4 % 20]] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    # Spellings that no training text has.
    for change in (lambda w: w[:4] + w[3:], lambda w: w[:5] + "o" + w[5:], lambda w: w[:3] + "*" + w[4:]):
        assert (model.score([f"tader {change(w)} miso" for w in insults]) >= 0.5).mean() >= 0.8
    # Margins are sums of kernels with the landmarks, and no word has one of its own.
    words = [p for w in [*insults, *usual, "unheard", "x*y", "é" * 40] for p in pieces_of(w)]
    unit = kernel(words, model.landmarks) / np.outer(np.sqrt(kernel(words)[:, 0]), model.norms)
    assert model.margins(words) == pytest.approx(unit @ model.shares + model.bias, abs=2e-3)

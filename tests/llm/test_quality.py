"""Quality measures against plain Python, and the verdict on odd texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from newswire.llm.quality import COMMON_WORDS, quality_rules


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices(COMMON_WORDS[:28], k=n // 2) + [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"] * (n // 50))
    clean = {i: "\n".join(prose(60) for _ in range(6)) for i in range(40)}
    junk = {100: "### $$$ %%% &&& " * 3 + " ".join(f"x{i}***" for i in range(300)), 101: " ".join(f"{i * 7919}" for i in range(300)),
            102: "same words again " * 50, 103: "too short", 104: None, 105: "", 106: " \n \n", 107: "a\nb\na\n a\n\né*é 和平\x0bx",
            108: "The cat sat, the cat sat, The cat sat. THE CAT SAT the cat sat"}
    rows = [(t, i, None if i % 7 == 0 else "en") for i, t in (clean | junk).items()]
    got = {r.id: r for r in quality_rules(spark.createDataFrame(rows, "text string, doc_id long, lang string")).collect()}
    for text, i, _ in rows:
        r, want = got[i], measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
    assert all(got[i].kept or got[i].base_failed for i in clean) and not any(got[i].kept for i in junk)
    assert got[104].char_distance is None and got[104].word_distance is None


def test_distance_is_jensen_shannon(spark):
    rows = [(1, "aaab"), (2, "11A")]
    got = {r.id: r.char_distance for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang")).collect()}
    whole = [4 / 7, 1 / 7, 2 / 7]
    for i, p in ((1, [1, 0, 0]), (2, [0, 1 / 3, 2 / 3])):
        half = lambda x, y: sum(a * math.log2(a / ((a + b) / 2)) for a, b in zip(x, y) if a) / 2
        assert got[i] == pytest.approx(math.sqrt(half(p, whole) + half(whole, p)))


def test_an_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0

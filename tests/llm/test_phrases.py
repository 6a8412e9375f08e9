"""Phrase mining against plain counting."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from newswire.llm import phrases
from newswire.llm.bit_map import MAP_BITS
from newswire.llm.phrases import collocations

SCHEMA = "text string, lang string, phrase string"


def expected(rows, min_count, top, cover=80):
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 2}
    scored = {}
    for (lang, *w), a in frequent.items():
        longer = [n for (other, *v), n in frequent.items() if other == lang and len(v) > len(w)
                  and any(v[i : i + len(w)] == w for i in range(len(v)))]
        if any(100 * n >= cover * a for n in longer):
            continue
        cuts = [(found[(lang, *w[:k])], found[(lang, *w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        scored.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, own in scored.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    )


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "city", "hall", "é", "日本", "x-y", "\x07a", "THE", "of", "und", "(b)"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "! ", " \x0b"]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.choice((4, 12))]) + rng.choice(gaps) for _ in range(n))
    rows = [(text(rng.randrange(40)), rng.choice(["en", "en", "de", None, "und", ""])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" .,\n", "en"), (text(4000), "en")] + rows[:20]


def test_equals_plain_counting(spark):
    rows = made_up()
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(7)
    for top in (15, 2000):
        found = collocations(table, min_count=8, top=top, shards=3)
        assert sorted(map(tuple, found.collect())) == expected(rows, 8, top)


def test_counts_that_products_take_beyond_64_bits(spark):
    score = F.expr("(2000000 * cast(a as decimal(25, 0))) div (cast(l as decimal(25, 0)) + r)")
    table = spark.createDataFrame([(10**17 - 1, 10**17, 10**17)], "a long, l long, r long")
    assert table.select(score).first()[0] == 999_999


def test_tables_without_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, None), ("one two", "en", "x")], SCHEMA)).collect() == []


def test_a_task_passes_each_phrase_on_once(monkeypatch):
    texts = [b"a b c. a b", b"b a  b", None, b"c"] * 5
    batch = lambda: pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.binary()), "lang": ["x", "x", "y", "y"] * 5, "lang_key": pa.array([1, 1, 2, 2] * 5)})
    every = SimpleNamespace(value=np.full(1 << MAP_BITS - 6, 2**64 - 1, np.uint64))
    counted = lambda: [tuple(r.values()) for found in phrases._count(iter([batch(), batch()]), every) for r in found.to_pylist()]
    rows = counted()
    got = {row[:3]: row[3] for row in rows}
    assert len(got) == len(rows)
    assert (got["x", 2, b"a b"], got["x", 1, b"b"], got["y", 1, b"c"], got["x", 0, b""], got["y", 0, b""]) == (30, 40, 10, 80, 10)
    monkeypatch.setattr(phrases, "HELD", 1)
    parts = Counter()
    for *phrase, n in counted():
        parts[tuple(phrase)] += n
    assert parts == got


def test_rows_to_add_up_do_not_grow_with_the_parts_of_the_table(spark):
    every = spark.sparkContext.broadcast(np.full(1 << MAP_BITS - 6, 2**64 - 1, np.uint64))
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(0, 50 * cores, 1, 5 * cores).selectExpr("cast('a b' as binary) as text", "'en' as lang", "1L as lang_key")
    counts = phrases._counts_by_task(texts, every).where("size = 2").collect()
    assert sum(row.n for row in counts) == 50 * cores
    assert len(counts) <= 2 * cores

"""Shared lines against a plain-Python count."""

from __future__ import annotations

import random
from collections import defaultdict

from newswire.llm.line_dedup import drop_shared_lines
from newswire.llm.text import LOWER, SPACES, UPPER


def without_shared_lines(rows):
    """id -> (text, lines, dropped)."""
    key = lambda line: line.strip(SPACES).translate(str.maketrans(UPPER, LOWER))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_a_plain_count(spark):
    rng = random.Random(1)
    lines = [f"A shared line, number {i}, of text" for i in range(30)] + [
        "", "  ", "short", "exactly 20 letters..", "only 19 characters.", "ÄÖÜ straße 和 déjà vu, encore",
        "Ends in a no-break space\xa0", " \t a shared line, NUMBER 3, of text \r",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(120)] + [None, "", "\n", "\n\n", lines[0], lines[0]]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(t, i, "kept", 5) for i, t in rows], "text string, doc_id long, line string, pos int")
    got = drop_shared_lines(docs)
    assert got.columns == ["text", "doc_id", "line", "pos", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == without_shared_lines(rows)


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    line = "the same line in every row"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (1, f"{line}\nb"), (2, line)], "doc_id long, text string")
    assert {r.n_dropped for r in drop_shared_lines(docs).collect()} == {0}
    more = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    got = sorted((tuple(r) for r in drop_shared_lines(more).collect()), key=repr)
    assert got == sorted([(1, "", 1, 1), (1, "", 1, 1), (1, "b", 2, 1), (2, "", 1, 1), (3, line, 1, 0), (None, line, 1, 0)], key=repr)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = drop_shared_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

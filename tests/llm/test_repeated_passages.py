"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from newswire.llm.repeated_passages import remove_repeated_passages


def without_repeats(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [11, 35])
def test_equals_a_count_of_every_window(spark, window):
    rng = random.Random(window)
    word = lambda: f"w{rng.randrange(5000)}"
    passages = [[word() for _ in range(n)] for n in (window - 1, window, window + 1, window + 7, 3 * window)]
    texts = []
    for _ in range(150):
        words = [word() for _ in range(rng.randrange(60))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", " ", "a " * (window + 1), "b " * window, texts[0], texts[0], "é " * 3 + " ".join(passages[4]), "x\xa0y " * 40]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, found string").repartition(5)
    got = {r.id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, window=window).collect()}
    assert got == dict(enumerate(without_repeats(texts, window)))


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, "a b"), (1, text), (1, text)], "doc_id long, text string")
    got = sorted((tuple(r) for r in remove_repeated_passages(docs).collect()), key=repr)
    assert got == sorted([(None, 40, 40, ""), (None, 2, 0, "a b"), (1, 40, 40, ""), (1, 40, 40, "")], key=repr)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, window=34)

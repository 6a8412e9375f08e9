"""Merkle manifests against a plain recomputation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from newswire.llm.merkle import fold_proof, merkle_manifest, proof_digest, row_digest

SCHEMA = "doc_id long, lang string, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and per leaf its siblings level by level."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for at in runs:
            for own in range(at, min(at + 8, len(nodes))):
                for i in groups[own]:
                    siblings[i] += [n for k, n in enumerate(nodes[at : at + 8], at) if k != own]
        groups = [sum(groups[at : at + 8], []) for at in runs]
        nodes = [sha(*nodes[at : at + 8]) for at in runs]
    return nodes[0], siblings


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    parts = []
    for lang in langs:
        own = sorted((r[0] is not None, r[0] or 0, leaf(*r[:3])) for r in rows if r[1] == lang)
        parts.append((own, *tree([digest for *_, digest in own])))
    root, above = tree([subroot for _, subroot, _ in parts])
    return sorted(
        (digest, subroot, root, sha(*down, *up))
        for (own, subroot, siblings), up in zip(parts, above)
        for (*_, digest), down in zip(own, siblings)
    )


ODD = [(None, None, None), (None, None, None), (3, "", ""), (3, "", ""), (4, "é", "ü" * 5000), (5, "z", None)]
MANY = [(i * 7 % 601, "en" if i % 5 else f"l{i % 55}", f"text {i}") for i in range(600)]


@pytest.mark.parametrize("rows", [ODD, MANY, MANY[:9] + ODD, ODD[2:3]])
def test_manifest_equals_a_plain_recomputation(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).withColumn("leaf", row_digest("doc_id", "lang", "text"))
    found = merkle_manifest(table).select(
        "leaf", "subroot", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof")).alias("folded")
    ).collect()
    assert sorted(tuple(r[:4]) for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.createDataFrame([(*r, None) for r in MANY[:20]], SCHEMA).withColumn("leaf", row_digest("doc_id", "lang", "text"))
    changed = row_digest("doc_id", "lang", F.concat("text", F.lit("!")))
    assert merkle_manifest(table).where(fold_proof(changed, F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("leaf", row_digest("doc_id"))
    assert merkle_manifest(table).collect() == []

"""The stages on a small corpus, made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline as cp


def test_each_stage_decides_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices(["ta", "mi", "ro", "len", "su"], k=3))
    clean = [" ".join(word() for _ in range(60)) for _ in range(200)]
    rows = [(i, t, "a" if i % 2 else "b", 0) for i, t in enumerate(clean)]
    rows += [(300 + i, f"{' '.join(word() for _ in range(30))} blorfnik", "a", 1) for i in range(60)]
    rows += [(400 + i, clean[i] + " more", "a", 0) for i in range(20)] + [(500, None, None, None), (None, "no id", "a", None), (501, "", "b", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, toxic int")
    table.select("doc_id", "toxic").where("toxic is not null").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table.selectExpr("doc_id", "text", "'en' lang", "source", "length(text) n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = cp.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - set(range(300, 360))
    assert sorted(map(repr, cp.drop_repeated_lines(spark, left, "").select("doc_id").collect())) == sorted(map(repr, left.select("doc_id").collect()))
    single = cp.drop_near_duplicates(spark, left, "")
    assert {r.doc_id for r in single.collect()} == set(range(200)) | {None, 500, 501}
    mixed = cp.mix(spark, single, "")
    assert mixed.columns == docs.columns and mixed.count() > 200
    final = cp.run(spark, str(tmp_path))
    assert final.columns == ["id", "tokens"] and final.count() >= mixed.count() - 5
    assert [n for n, _ in cp.STAGES][0] == "toxicity" and len(cp.STAGES) == 5

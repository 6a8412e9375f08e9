"""From raw documents to subword ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns a
table that is written before the next one reads it. All but the last return the columns
of ``docs``. The docstring of each stage's operator says what it does with nulls and odd rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.llm.line_dedup import drop_shared_lines
from newswire.llm.merge_dropout import encode_with_dropout
from newswire.llm.mixing import mix_sources
from newswire.llm.near_duplicates import near_duplicates
from newswire.llm.storage import stored
from newswire.llm.toxicity import score_toxicity, train_toxicity
from newswire.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic, judged where they are read."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    # Scored as a document of its own number, a row needs no join to learn its verdict.
    whole = docs.select(F.struct("*").alias("id"), "text")
    return score_toxicity(whole, model, id_col="id").where("score < 0.5").select("id.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others share."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_duplicates(docs).where("kept").select(F.col("id").alias("doc_id")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    return docs.join(kept.hint("merge"), docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents, as often as a 5 : 2 : 1 mix of their sources takes them."""
    taken = mix_sources(docs, whole=True).where("copies > 0").select("id", "version", "copies").distinct()
    # A row's text tells it from others with its id.
    return docs.join(
        taken.hint("merge"), docs.doc_id.eqNullSafe(taken.id) & (F.xxhash64(docs.text) == taken.version)
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*(docs[c] for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(id, tokens)``: subword ids under merge dropout."""
    return encode_with_dropout(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("subword ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

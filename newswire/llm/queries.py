"""Corpus queries: each applies one operator to its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.llm.html_text import extract_main_text
from newswire.llm.jaccard_join import similar_texts
from newswire.llm.line_dedup import drop_shared_lines
from newswire.llm.merge_dropout import decode_tokens, encode_with_dropout
from newswire.llm.merkle import fold_proof, merkle_manifest, proof_digest, row_digest
from newswire.llm.mixing import mix_sources
from newswire.llm.near_duplicates import near_duplicates
from newswire.llm.neighbours import nearest_neighbours
from newswire.llm.phrases import collocations
from newswire.llm.quality import quality_rules
from newswire.llm.repeated_passages import remove_repeated_passages
from newswire.llm.text import lower_ascii
from newswire.llm.token_files import read_token_files, write_token_files
from newswire.llm.toxicity import score_toxicity, train_toxicity
from newswire.session import read_table, work_dir


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 85 % similarity of their five-word shingles; one of each group is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85).withColumnRenamed("id", "doc_id")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it had, how many went as shared, and a digest of the rest."""
    found = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it had, how many went as repeats of 35 words or more, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the files written for the whole corpus, and their check sum."""
    folder = work_dir(spark, "token-files")
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=1)
    return read_token_files(spark, folder).withColumnRenamed("id", "doc_id")


def dropout_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's ids under merge dropout, and a digest of the text they decode to."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    decoded = decode_tokens(encode_with_dropout(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(F.col("id").alias("doc_id"), "tokens", F.sha2("text", 256).alias("text_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict, per document."""
    judged = quality_rules(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages").repartition("page_id"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(table, table.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the fifth held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = lambda i: F.crc32(F.col(i).cast("string")) % 5 == 0
    model = train_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    scores = score_toxicity(documents, model)
    return scores.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' Merkle manifest, checked against a copy in which a third of the rows lost its capitals."""
    documents = read_table(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    rows = documents.select(
        "doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        row_digest("doc_id", "source", "lang", "n_chars", changed).alias("found_leaf"),
    )
    folded = merkle_manifest(rows).withColumn("folded_root", fold_proof(F.col("found_leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language's documents."""
    return collocations(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined by 85 % similarity of their four-word shingles, without missing a link."""
    found = similar_texts(read_table(spark, tables_dir, "documents"), percent=85, shingle=4)
    return found.withColumnRenamed("id", "doc_id")

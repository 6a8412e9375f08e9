"""Lines that many documents share are kept in one document only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.functions.columns import with_computed
from newswire.llm.storage import stored
from newswire.llm.text import SPACES, lower_ascii


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``docs`` with shared lines removed from its texts, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to the case
    of A to Z. A line of ``min_chars`` or more found in ``min_docs`` documents or more
    stays only in the document with the largest id. ``n_lines`` counts lines before
    dropping; columns of ``docs`` with these two names are replaced.

    A null text counts as one empty line and becomes an empty text. A row without id
    keeps its lines and does not count as a document. Rows that repeat an id count as
    one document.

    Only line hashes (96 bits), ids and positions are shuffled to find the shared lines.
    A line that a large share of all documents hold is counted per task first.
    """
    source = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    ).withColumn("version", F.xxhash64("text"))
    line = F.posexplode(F.split("text", "\n")).alias("pos", "line")
    key = lower_ascii(F.btrim("line", F.lit(SPACES)))
    keys = with_computed(source.where("id is not null").select("id", "version", line), "key", key)
    found = stored(
        keys.where(F.char_length("key") >= min_chars).select(
            "id", "version", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")
        ),
        "line-hashes",
    )
    shared = found.groupBy("h1", "h2").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
    dropped = (
        found.join(shared.where(F.col("n") >= min_docs), ["h1", "h2"])
        .where("id != keeper")
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    # The dropped positions grow with the corpus, so they are never broadcast.
    marked = source.join(dropped.hint("merge"), ["id", "version"], "left")
    split = with_computed(marked, "lines", F.split("text", "\n"))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "dropped"), lambda i: F.get("lines", i))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {
        text_col: text,
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    return split.select(*(value.alias(name) for name, value in columns.items()))

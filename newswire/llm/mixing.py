"""Mix sources to target weights, by words, with an exact budget for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.storage import stored
from newswire.llm.text import word_count

#: Ranges of the random key that each source is sorted in; a running sum never spans more than one.
RANGES_BITS = 12


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn. All targets
    together make up all sizes. Sources that would exceed ``max_epochs`` times their
    size stop there and the others share the excess by weight. That is one common
    level of words per unit of weight: with sources ordered by the level at which they
    stop, it is the highest that any leading run of stopped ones leaves to the rest.
    """
    everyone, earlier = Window.partitionBy(), (Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    stop = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(*earlier)
    before = lambda name: F.coalesce(F.sum(name).over(stop), F.lit(0))
    level = (F.sum("source_size").over(everyone) - before("cap")) / (F.sum("weight").over(everyone) - before("weight"))
    return (
        totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("level", level)
        .select("source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everyone)).alias("target"))
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 0, whole: bool = False,
) -> DataFrame:
    """``(id, version, size, source_size, target, taken, copies)`` per row of ``docs``.

    Each source's documents are laid end to end in the order of a seeded hash. The mix
    takes the whole row as often as it fits into the source's target, then the leading
    part that fills the target exactly. ``taken`` is the number of words taken of a
    document, repeats counted. The one document per source at the cut is taken in part;
    with ``whole`` it is taken if at least half of it fits. ``copies`` is how often a
    document occurs in the mix, in whole or in part. ``version`` is the text's hash, which tells
    rows with the same id apart.

    A null source is a source of its own, a null text has size 0, and a text without
    words is taken whenever its place is. Equal rows tie in an order that changes no sum.
    """
    text = F.col(text_col)
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.col(source_col).alias("source"),
            word_count(text).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key"),
        ).withColumn("range", F.shiftrightunsigned("key", 64 - RANGES_BITS)),
        "sizes",
    )
    of_source = Window.partitionBy("source")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", "range", (F.sum("words").over(of_source.orderBy("range")) - F.col("words")).alias("base")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = ranges.alias("r").join(
        source_targets(totals, weights, max_epochs).alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))
    ).select("r.*", "source_size", "target")
    in_range = Window.partitionBy("source", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    laid = sized.withColumn("end", F.sum("size").over(in_range)).alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    room = F.round(F.col("target") - epochs * F.col("source_size")) - (F.col("base") + F.col("end") - F.col("size"))
    part = F.least(F.greatest(room.cast("long"), F.lit(0)), "size")
    if whole:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    again = F.when(F.col("size") == 0, room > 0).otherwise(part > 0).cast("long")
    return laid.select(
        "id", "version", "size", "source_size", "target", (epochs * F.col("size") + part).alias("taken"),
        (epochs + again).alias("copies"),
    )

"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The value comes out of a one-element ``explode``. Spark never pushes a
    filter on a generator's output below the generator, so a later predicate
    on ``name`` reuses the computed value instead of copying an expensive
    expression (an XML or date parse) into the pushed-down filter.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))

"""Shape entries into the publishable record: keep, normalize, flatten, expand.

All of these are projections decided at plan time from the DataFrame's schema,
so they work unchanged on batch and streaming DataFrames and fuse into one
``Project`` node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.functions.transliterate import ascii_any, ascii_latin
from newswire.spec import DEFAULT_ROLES, ColumnRoles


def _kept(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string").alias(name)


def keep_columns(df: DataFrame, keep: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Project ``carry`` then ``keep`` in order; absent kept fields become null."""
    return df.select(*[F.col(c) for c in carry], *[_kept(df, c).alias(c) for c in keep])


def normalized(df: DataFrame, name: str, script: str = "any") -> Column:
    """Null for a missing, null or empty value, otherwise its ASCII transliteration.

    ``script='latin'`` keeps the work JVM-side for Latin-only text;
    ``script='any'`` also spells other scripts (Chinese as pinyin).
    """
    if name not in df.columns:
        return F.lit(None).cast("string")
    value = F.col(name)
    ascii_value = ascii_latin(value) if script == "latin" else ascii_any(df.sparkSession, value)
    return F.when(value.isNull() | (value == ""), F.lit(None).cast("string")).otherwise(ascii_value)


def normalize_columns(df: DataFrame, columns: Sequence[str], script: str = "any") -> DataFrame:
    """Replace each listed text column with its normalized value."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalized(df, c, script) for c in present})


def struct_leaves(schema: T.DataType, parent: str, separator: str = "_") -> list[tuple[str, list[str]]]:
    """(output name, field path) for each leaf of a struct, depth first.

    Arrays and maps are leaves kept whole; an empty struct yields nothing.
    Names join the full path with the separator: ``d_b_c`` for ``d.b.c``.
    """
    out: list[tuple[str, list[str]]] = []

    def walk(dt: T.DataType, path: list[str]) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, path + [f.name])
        else:
            out.append((separator.join([parent] + path), path))

    if isinstance(schema, T.StructType):
        walk(schema, [])
    return out


def leaf_columns(df: DataFrame, parent: str, separator: str = "_") -> list[tuple[str, Column]]:
    """(name, column) for each flattened leaf of a struct column.

    Leaves of a null parent (or a null inner struct) are null. ``getField`` is
    used so names holding dots or colons are safe.
    """
    if parent not in df.columns:
        raise ValueError(f"cannot expand missing column {parent!r}")
    cols = []
    for name, path in struct_leaves(df.schema[parent].dataType, parent, separator):
        c = F.col(parent)
        for p in path:
            c = c.getField(p)
        cols.append((name, c))
    return cols


def flatten_struct(df: DataFrame, parent: str, separator: str = "_", carry: Sequence[str] = ()) -> DataFrame:
    """``carry`` columns plus one column per leaf of ``parent``."""
    return df.select(*[F.col(c) for c in carry], *[c.alias(n) for n, c in leaf_columns(df, parent, separator)])


def expand_columns(df: DataFrame, parents: Sequence[str], separator: str = "_") -> DataFrame:
    """Add the leaves of each listed struct column, keeping the parent.

    A leaf named like an existing column replaces that column.
    """
    out = df
    for parent in parents:
        out = out.withColumns(dict(leaf_columns(out, parent, separator)))
    return out


def transform_entries(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES, carry: Sequence[str] = (),
                      script: str = "any") -> DataFrame:
    """One projection giving the publishable record.

    Output: ``carry``, the keep list (normalized where also listed), the
    normalize-only columns, then the leaves of each expand column. Parents of
    expanded columns appear only when kept. Everything else is dropped.
    """
    exprs: dict[str, Column] = {}
    for c in list(roles.keep) + list(roles.normalize):
        if c in exprs:
            continue
        exprs[c] = normalized(df, c, script) if c in roles.normalize else _kept(df, c)
    for parent in roles.expand:
        for name, leaf in leaf_columns(df, parent, roles.separator):
            exprs.pop(name, None)
            exprs[name] = leaf
    return df.select(*[F.col(c) for c in carry], *[e.alias(n) for n, e in exprs.items()])

"""Target tables: where stored articles live.

Jobs that load articles only append rows to a target, and its key is
unique. ``ParquetTarget`` keeps the table as Parquet files in a shared folder
(appends add files and never rewrite existing ones; corrections replace the table as a whole). ``JdbcTarget`` keeps it
in a database reached over JDBC; both expose ``ensure``, ``scan``, ``keys``
and ``append``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.sources.generations import Generations
from newswire.spec import RECORD_SCHEMA


_PART = "_part"


class ParquetTarget:
    """An insert-only table kept as Parquet files, in ``parts`` by a hash of the key.

    A batch of new rows is compared only with the parts that its keys can be in. ``replace`` writes the
    whole table anew; readers see it once it is complete.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA, key: str = "id",
                 parts: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.parts = parts
        self._kept = Generations(spark, path)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, path: str) -> None:
        # Rebalancing gives a small batch one file per part and splits the parts of a large one.
        dealt = rows.select(*self.schema.names, self._part().alias(_PART)).hint("rebalance", _PART)
        dealt.write.mode("append").partitionBy(_PART).parquet(path)

    def _read(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(_PART, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self._kept.latest())

    def ensure(self) -> "ParquetTarget":
        """Create the empty table when absent; a second call changes nothing."""
        if self._kept.latest() is None:
            self._write(self.spark.createDataFrame([], self.schema), self._kept.next())
        return self

    def scan(self) -> DataFrame:
        return self._read().select(*self.schema.names)

    def keys(self, batch: DataFrame | None = None) -> DataFrame:
        """The stored keys; with ``batch``, at least those that its rows may have."""
        stored = self._read()
        if batch is not None:
            # At most ``parts`` numbers.
            found = [r[0] for r in batch.select(self._part()).distinct().collect()]
            stored = stored.where(F.col(_PART).isin(found))
        return stored.select(self.key)

    def append(self, rows: DataFrame) -> None:
        self._write(rows, self._kept.latest() or self._kept.next())

    def replace(self, rows: DataFrame, schema: T.StructType | None = None) -> "ParquetTarget":
        """Put ``rows`` in the place of all stored ones, under a new ``schema`` if one is given."""
        self.schema = schema or self.schema
        self._write(rows, self._kept.next())
        return self


def key_borders(keys: DataFrame, slices: int = 8, sample_rows: int = 10_000) -> list[str]:
    """Borders that cut a one-column table of text keys into ``slices`` ranges of similar size.

    They are read off the ``sample_rows`` keys that come first by hash, which are spread like all keys.
    """
    key = F.col(keys.columns[0])
    sample = keys.where(key.isNotNull()).orderBy(F.xxhash64(key)).limit(sample_rows).collect()
    ordered = sorted({r[0] for r in sample}, key=str.encode)
    return sorted({ordered[len(ordered) * i // slices] for i in range(1, slices)} if ordered else [], key=str.encode)


class JdbcTarget:
    """An insert-only table in a database, through Spark's JDBC source and sink.

    ``scan`` reads in parallel slices: each slice is one predicate, and the
    predicates cover every row exactly once. They split the key's string range at
    ``boundaries``, which ``key_borders`` finds for keys known from elsewhere, such as the topic or
    an earlier scan. The database must compare keys byte by byte (collation ``C``).
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 schema: T.StructType = RECORD_SCHEMA, key: str = "id",
                 boundaries: Sequence[str] = ("1", "5", "a", "h", "p", "x"),
                 write_partitions: int = 8, batch_size: int = 1000, fetch_size: int = 1000):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.schema = schema
        self.key = key
        self.boundaries = list(boundaries)
        self.write_partitions = write_partitions
        self.batch_size = batch_size
        self.fetch_size = fetch_size

    def slice_predicates(self) -> list[str]:
        k = f'"{self.key}"'
        b = [border.replace("'", "''") for border in self.boundaries]
        if not b:
            return ["1 = 1"]
        preds = [f"{k} < '{b[0]}'"]
        preds += [f"{k} >= '{lo}' AND {k} < '{hi}'" for lo, hi in zip(b, b[1:])]
        preds += [f"{k} >= '{b[-1]}'", f"{k} IS NULL"]
        return preds

    def create_table_sql(self) -> str:
        cols = ", ".join(
            f'"{f.name}" TEXT NOT NULL' if f.name == self.key else f'"{f.name}" TEXT'
            for f in self.schema.fields
        )
        return f'CREATE TABLE {self.table} ({cols}, PRIMARY KEY ("{self.key}"))'

    def ensure(self) -> "JdbcTarget":
        """Create the table with its primary key unless it exists."""
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            meta = conn.getMetaData()
            # Databases store unquoted names in upper, lower or mixed case.
            names = (self.table, self.table.upper(), self.table.lower())
            exists = any(bool(meta.getTables(None, None, name, None).next()) for name in names)
            if not exists:
                stmt = conn.createStatement()
                stmt.execute(self.create_table_sql())
                stmt.close()
        finally:
            conn.close()
        return self

    def scan(self) -> DataFrame:
        props = dict(self.properties, fetchsize=str(self.fetch_size))
        return self.spark.read.jdbc(self.url, self.table, predicates=self.slice_predicates(), properties=props)

    def keys(self, batch: DataFrame | None = None) -> DataFrame:
        """The stored keys, whatever the batch."""
        return self.scan().select(self.key)

    def append(self, rows: DataFrame) -> None:
        props = dict(self.properties, batchsize=str(self.batch_size), numPartitions=str(self.write_partitions))
        rows.select(*[f.name for f in self.schema.fields]).write.jdbc(self.url, self.table, "append", props)

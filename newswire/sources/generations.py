"""Tables that are replaced as a whole: numbered folders, of which the last complete one counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NAME = "gen="


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_once(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a folder of their own, unless an earlier attempt completed it.

    Files of an attempt that did not complete are not visible to readers and stay where they are.
    """
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("append").parquet(path)


class Generations:
    """The folders ``gen=000000``, ``gen=000001``, ... under ``root``.

    A generation counts once Spark has marked it complete, so a failed replacement leaves the
    one before in force. Older generations are kept: running readers may still use them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _started(self) -> list[int]:
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(n[len(_NAME):]) for n in names if n.startswith(_NAME))

    def path(self, number: int) -> str:
        return f"{self.root}/{_NAME}{number:06d}"

    def complete(self) -> list[int]:
        """Numbers of the complete generations, oldest first."""
        return [n for n in self._started() if path_exists(self.spark, f"{self.path(n)}/_SUCCESS")]

    def latest(self) -> str | None:
        """Folder of the generation in force, None before the first."""
        found = self.complete()
        return self.path(found[-1]) if found else None

    def next(self) -> str:
        """Folder for the next generation, past any that was started."""
        return self.path(max(self._started(), default=-1) + 1)

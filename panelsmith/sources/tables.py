"""Stored tables: Parquet directories read with declared schemas.

A table directory holds the tables of one deployment under fixed names, as
``<root>/<name>.parquet``. Writes are whole Spark jobs: an append adds the
files of one job, a replace overwrites the directory. A table that is read while
it is replaced can be a ``SwitchedTable`` of the catalog instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas

FEED_TABLE = "feed_fetches"
RAW_TABLE = "raw_comics"
DIM_TABLE = "comic_dim"
FACT_TABLE = "comic_metrics"

BUCKET_KEY = "comic_id"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the table directory ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one Parquet file rather than a table directory."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


@dataclass(frozen=True)
class SwitchedTable:
    """A catalog table whose rows are replaced all at once.

    Each replacement is written to a new folder under ``folder``; one statement
    then points the table there. A reader finds the old rows or the new ones,
    and a query that has started goes on reading the old files. A run that
    stops before the switch leaves the table as it was. Old folders stay: remove
    them once no query can be reading them. For readers in other applications,
    the session's catalog must be a shared metastore.

    With ``buckets``, a new table is kept in that many files by comic_id, each
    sorted by it. Two tables with as many buckets are joined on comic_id, and
    each is grouped by it, without a shuffle.
    """

    name: str
    folder: str
    buckets: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def location(self, spark: SparkSession) -> str:
        """The folder that the table points to now, for jobs that take a path."""
        described = spark.sql(f"DESCRIBE FORMATTED {self.name}").where("col_name = 'Location'")
        return described.first()["data_type"]

    def write(self, rows: DataFrame, path: str) -> None:
        """Write rows that ``switch`` can point to. Bucketed ones are a catalog
        table of their own until then."""
        if self.buckets is None:
            rows.write.parquet(path)
            return
        dealt = rows.repartition(self.buckets, BUCKET_KEY).write.bucketBy(self.buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
        dealt.option("path", path).saveAsTable(self._beside(path))

    def _beside(self, path: str) -> str:
        """Name of the table that bucketed rows at ``path`` are written as."""
        database = self.name.rpartition(".")[0]
        return f"{database}.{path.rpartition('/')[2]}" if database else path.rpartition("/")[2]

    def switch(self, spark: SparkSession, path: str) -> None:
        """Point the table to the rows at ``path``; create it if it is missing.
        A table cannot take rows with other columns."""
        if not spark.catalog.tableExists(self.name):
            if self.buckets is None:
                spark.catalog.createTable(self.name, path, "parquet", spark.read.parquet(path).schema)
            else:
                spark.sql(f"ALTER TABLE {self._beside(path)} RENAME TO {self.name}")
            return
        schema = spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in schema] != [(f.name, f.dataType) for f in self.read(spark).schema]:
            raise ValueError(f"{self.name} has other columns than its replacement")
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{quoted}'")
        if self.buckets is not None:
            spark.sql(f"DROP TABLE {self._beside(path)}")  # the files belong to the switched table now


def read_table(spark: SparkSession, path: str | SwitchedTable, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; a missing table is an
    error."""
    if isinstance(path, SwitchedTable):
        return path.read(spark)
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FEED_FETCHES)


def read_raw(spark: SparkSession, path: str | SwitchedTable) -> DataFrame:
    return read_table(spark, path, schemas.RAW)


def raw_before_load(spark: SparkSession, path: str) -> DataFrame:
    """The raw table as a loader finds it: empty before the first load."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.RAW)
    return read_raw(spark, path)


def read_dim(spark: SparkSession, path: str | SwitchedTable) -> DataFrame:
    return read_table(spark, path, schemas.DIM)


def read_fact(spark: SparkSession, path: str | SwitchedTable) -> DataFrame:
    return read_table(spark, path, schemas.FACT)


def append_rows(batch: DataFrame, path: str) -> int:
    """Append a batch to a table in one write and return its row count.

    An empty batch writes nothing at all. The batch is persisted while it is
    probed for a first row and written, so it is evaluated once; the rows are
    counted by an observation of the write job itself. Lost cached blocks are
    recomputed from the batch's immutable inputs.
    """
    if is_single_file(batch.sparkSession, path):
        raise ValueError(
            f"{path} is a single Parquet file; a table that takes appends must be a directory"
        )
    stored = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if stored.isEmpty():
            return 0
        return _observed(stored, lambda rows: rows.write.mode("append").parquet(path))
    finally:
        stored.unpersist()


@dataclass(frozen=True)
class Replacement:
    """A table's new rows as written; ``publish`` makes them the table's rows."""

    target: str | SwitchedTable
    path: str
    rows: int

    def publish(self, spark: SparkSession) -> None:
        if isinstance(self.target, SwitchedTable):
            self.target.switch(spark, self.path)


def write_replacement(result: DataFrame, target: str | SwitchedTable) -> Replacement:
    """Write a query result that will replace all rows of ``target``: beside the
    old rows for a ``SwitchedTable``, over them for a path."""
    if isinstance(target, SwitchedTable):
        path = f"{target.folder.rstrip('/')}/{target.name.split('.')[-1]}_{uuid.uuid4().hex}"
        return Replacement(target, path, _observed(result, lambda rows: target.write(rows, path)))
    return Replacement(target, target, _observed(result, lambda rows: rows.write.mode("overwrite").parquet(target)))


def replace_table(result: DataFrame, target: str | SwitchedTable) -> int:
    """Replace a table with a query result and return the rows written, counted
    by an observation of the write job.

    No earlier row survives. With a path, a reader during the write may see a
    partial table; with a ``SwitchedTable`` it sees the old or the new one.
    """
    written = write_replacement(result, target)
    written.publish(result.sparkSession)
    return written.rows


def _observed(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Rows of ``df`` that ``write`` writes in its one job."""
    observation = Observation()
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])

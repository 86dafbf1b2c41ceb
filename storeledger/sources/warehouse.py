"""Where the warehouse keeps its tables, and how jobs write them.

All output lives under one root in the shared folder the cluster names in
``spark.checkpoint.dir``; every executor can read it and it survives executor
loss. A synced table is always written to a new versioned location, never over
the version it was computed from (Spark would delete the input before reading it).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # A single-machine session shares its local disk with its only
        # executor, so a fresh folder is a valid shared folder there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storeledger-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return configured.rstrip("/")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_rows(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Append a few rows made by a job itself, as one file for each partition folder.

    They go to Spark as an Arrow table, which needs no Python worker.
    """
    columns = zip(*rows)
    arrow = pa.table([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)], names=schema.names)
    spark.createDataFrame(arrow).coalesce(1).write.mode("append").partitionBy(*partition_by).parquet(path)


_VERSIONS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("run_id", T.LongType()),
])


class Warehouse:
    """A folder of warehouse tables with versioned, write-once locations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def from_session(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        return cls(spark, f"{shared_dir(spark)}/{name}")

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def new_location(self, table: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.location(table)}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def write_new(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to a fresh location, record it as current, and read it back."""
        path = self.new_location(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.publish({table: path})
        return self.spark.read.parquet(path)

    def publish(self, paths: dict[str, str], run_id: int | None = None) -> None:
        """Make ``paths`` the current versions of their tables, all at once: they are recorded in one file."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(table, path, now, run_id) for table, path in paths.items()]
        append_rows(self.spark, self.location("_versions"), rows, _VERSIONS_SCHEMA)

    def versions(self, of: Column | None = None) -> dict[str, str]:
        """The latest path of every table, among the versions for which ``of`` holds."""
        versions = read_if_exists(self.spark, self.location("_versions"))
        if versions is None:
            return {}
        latest = (versions if of is None else versions.where(of)).groupBy("table_name").agg(
            F.max_by("path", F.struct("published_at", "path")).alias("path"))
        return {r["table_name"]: r["path"] for r in latest.collect()}

    def last_run(self, of: Column) -> int:
        """The largest run id among the versions for which ``of`` holds; -1 if there is none."""
        versions = read_if_exists(self.spark, self.location("_versions"))
        largest = None if versions is None else versions.where(of).agg(F.max("run_id")).first()[0]
        return -1 if largest is None else largest

    def current_path(self, table: str) -> str | None:
        return self.versions(F.col("table_name") == table).get(table)

    def current(self, table: str) -> DataFrame | None:
        path = self.current_path(table)
        return None if path is None else self.spark.read.parquet(path)


def create_table(df: DataFrame, path: str, names: list[str] | None = None) -> DataFrame:
    """Store a query as a new table, renaming columns by position; fail if it exists."""
    out = df.toDF(*names) if names else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], replace: bool = False, gathered: bool = False) -> None:
    """Append ``df`` by partition, or replace only the partitions it contains.

    Replacing uses dynamic partition overwrite, so a rerun of the same months
    swaps them instead of doubling them, and untouched months stay as they are.
    Rows are first gathered by partition, so a month is a few files, however many tasks computed it.
    Those that are ``gathered`` already are written as they are.
    """
    writer = (df if gathered else df.hint("rebalance", *partition_by)).write.partitionBy(*partition_by)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)

"""Declared schemas of the warehouse's raw tables and schema-checked readers.

Every raw table is one Parquet dataset named ``<table>.parquet`` under a source
folder. Readers check the file schema against the declared one before any job
uses the data, so a changed upstream export fails the load instead of feeding
silently cast or missing columns into the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(12, 2)
_PRICE_COLUMNS = [
    T.StructField(f"price_{tariff}_country{country}", _MONEY)
    for tariff in ("regular", "promo", "clearance")
    for country in (1, 2, 3, 4)
]

SCHEMAS: dict[str, T.StructType] = {
    "sale_rows": T.StructType([
        T.StructField("date_id", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("unit_price", _MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "calendar_days": T.StructType([
        T.StructField("date_id", T.DateType()),
        T.StructField("month_id", T.IntegerType()),
        T.StructField("year_num", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
    ]),
    "code_lists": T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("parent_code", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]),
    "model_master": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("family_id", T.StringType()),
        T.StructField("fabric_id", T.StringType()),
        *_PRICE_COLUMNS,
    ]),
    "store_master": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("province_code", T.StringType()),
        T.StructField("salesperson", T.StringType()),
        T.StructField("zone_codes", T.ArrayType(T.StringType())),
    ]),
    "pos_ticket_heads": T.StructType([
        T.StructField("store_no", T.IntegerType()),
        T.StructField("ticket_no", T.LongType()),
        T.StructField("op_date", T.DateType()),
        T.StructField("till_no", T.IntegerType()),
        T.StructField("total_amount", _MONEY),
    ]),
    "pos_ticket_lines": T.StructType([
        T.StructField("store_no", T.IntegerType()),
        T.StructField("ticket_no", T.LongType()),
        T.StructField("op_date", T.DateType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("model_code", T.StringType()),
        T.StructField("size_code", T.StringType()),
        T.StructField("color_code", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("line_amount", _MONEY),
    ]),
    "item_variants": T.StructType([
        T.StructField("code_1", T.StringType()),
        T.StructField("code_2", T.StringType()),
        T.StructField("size_code", T.StringType()),
        T.StructField("color_code", T.StringType()),
    ]),
    "item_names": T.StructType([
        T.StructField("code_1", T.StringType()),
        T.StructField("code_2", T.StringType()),
        T.StructField("item_name", T.StringType()),
    ]),
    "step_calls": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("call_no", T.LongType()),
        T.StructField("call_kind", T.StringType()),
        T.StructField("called_at", T.TimestampNTZType()),
        T.StructField("step_ref", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("n_ok", T.LongType()),
        T.StructField("n_failed", T.LongType()),
        T.StructField("n_warnings", T.LongType()),
    ]),
    "run_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("step_no", T.IntegerType()),
    ]),
    "run_errors": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("error_text", T.StringType()),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A source file does not carry the columns and types declared for its table."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # Nullability is not part of what the source promises; names and types are.
    def strip(dt: T.DataType) -> str:
        if isinstance(dt, T.ArrayType):
            return f"array<{strip(dt.elementType)}>"
        return dt.simpleString()

    return [(f.name, strip(f.dataType)) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail when ``df`` differs from the declared schema of ``name``."""
    want, got = _shape(SCHEMAS[name]), _shape(df.schema)
    if want != got:
        raise SchemaMismatch(f"{name}: declared {want}, file has {got}")
    return df


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table and verify its schema against the declaration."""
    return check_schema(spark.read.parquet(table_path(source_dir, name)), name)


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Open a raw table as a file stream with the declared schema.

    ``<table>.parquet`` may be one file or a folder that new files land in; a
    one-character glob on the name makes the stream source accept either.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(source_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Sources:
    """Lazily opened raw tables of one source folder, each read once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> Sources:
        """The same folder with some tables taken from elsewhere, such as one day's delivery."""
        out = Sources(self.spark, self.source_dir)
        out._cache.update(self._cache, **{name: check_schema(df, name) for name, df in tables.items()})
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

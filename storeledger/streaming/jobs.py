"""Results maintained continuously as raw rows arrive as files.

Every job reads its raw table as a file stream with the declared schema and
keeps its progress in a checkpoint folder, so a restart after a stop neither
loses nor double-counts rows.

* Aggregates run as Spark streaming aggregations in ``update`` mode: the
  state store holds one row per key, late rows simply update an old key
  (nothing is dropped for lateness, so no watermark is set). Each micro-batch
  writes its changed keys to ``<output>/batch_id=<n>`` with dynamic partition
  overwrite, so a retried batch replaces its own output instead of adding to
  it. The current result is the newest row per key across batches.
* Row-by-row results (stream-static joins) use the Parquet file sink, whose
  commit log makes them exactly-once.
* The sales fact is one current table. A batch changes only the months it touches.
* The step log needs a run's earlier calls to number its steps, so each batch
  stores its calls and recomputes the step log of the runs it touched.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storeledger.functions.expressions import line_revenue, year_month
from storeledger.operators import facts, logs, quality
from storeledger.sources.parts import PartedTable
from storeledger.sources.tables import Sources, read_stream
from storeledger.sources.warehouse import Warehouse

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint, its output and any side table."""
    checkpoint: str
    output: str
    side: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = f"{Warehouse.from_session(spark).location('streams')}/{name}/{uuid.uuid4().hex}"
        return cls(f"{root}/checkpoint", f"{root}/output", f"{root}/side")


def run_until_caught_up(writer: DataStreamWriter, paths: StreamPaths) -> None:
    """Process every file available now, in as many micro-batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_totals(stream: DataFrame, paths: StreamPaths, keys: list[str], totals: list[Column], merged: list[Column]) -> DataFrame:
    """``totals`` of all rows that ever arrived, one row per key.

    Each batch stores the totals of its own rows; ``merged`` makes one of several when they are read. So the
    stream keeps no state, however many keys there are, and a repeated batch takes the place of its first try.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*keys).agg(*totals).withColumn(BATCH, F.lit(batch_id).cast("long")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(paths.output))

    run_until_caught_up(stream.writeStream.foreachBatch(write), paths)
    return stream.sparkSession.read.parquet(paths.output).groupBy(*keys).agg(*merged)


def total(name: str, kind: str = "bigint") -> Column:
    """The sum of a column under its own name."""
    return F.sum(name).cast(kind).alias(name)


# --- the sales fact ------------------------------------------------------------

def stream_sales_fact(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                      files_per_batch: int | None = None, arrivals_dir: str | None = None) -> DataFrame:
    """The monthly sales fact kept current as sale rows arrive, late rows updating old months.

    Each batch is added up to fact rows and merged into the months it touches, so the table holds one
    version of every row and the stream needs no state. ``arrivals_dir`` is where sale_rows.parquet
    arrives, if not beside the lookup tables in ``sf_dir``.
    """
    paths = paths or StreamPaths.fresh(spark, "sales_fact")
    src = Sources(spark, sf_dir)
    lookups = src.calendar_days, src.model_master, src.code_lists, src.store_master
    table = PartedTable(Warehouse(spark, paths.output), "fact_sales", "month_id")

    def add(batch: DataFrame, batch_id: int) -> None:
        table.change(facts.sales_fact(batch, *lookups), facts.added_facts, batch_id)

    sales = read_stream(spark, arrivals_dir or sf_dir, "sale_rows", files_per_batch)
    run_until_caught_up(sales.writeStream.foreachBatch(add), paths)
    current = table.read()
    return facts.sales_fact(src.sale_rows.limit(0), *lookups) if current is None else current


# --- the step log --------------------------------------------------------------

def stream_step_log(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """The step log kept current from logger calls arriving in any order.

    A step's number depends on every earlier start of its run, so each batch
    stores its calls and rebuilds the step log of just the runs it touched.
    """
    paths = paths or StreamPaths.fresh(spark, "step_log")
    calls = read_stream(spark, sf_dir, "step_calls", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(paths.side))
        seen = spark.read.parquet(paths.side).where(F.col(BATCH) <= batch_id).drop(BATCH)
        touched = batch.select("run_id").distinct()
        steps = logs.step_log(seen.join(touched, "run_id", "left_semi"))
        (steps.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(paths.output))

    run_until_caught_up(calls.writeStream.foreachBatch(write), paths)
    out = spark.read.parquet(paths.output)
    newest = out.groupBy("run_id").agg(F.max(BATCH).alias(BATCH))
    return out.join(newest, ["run_id", BATCH]).select(*logs.STEP_LOG_COLUMNS)


# --- ticket streams ----------------------------------------------------------

def stream_duplicate_tickets(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Ticket keys seen in more than one header row, as headers stream in."""
    paths = paths or StreamPaths.fresh(spark, "duplicate_tickets")
    heads = read_stream(spark, sf_dir, "pos_ticket_heads", files_per_batch)
    current = run_totals(heads, paths, quality.TICKET_KEY, [F.count(F.lit(1)).alias("copies")], [total("copies")])
    return current.where(F.col("copies") > 1)


STREAM_DUPLICATE_TICKETS_SQL = """
SELECT store_no, ticket_no, op_date, COUNT(*) AS copies FROM pos_ticket_heads GROUP BY ALL HAVING COUNT(*) > 1
"""


def stream_lines_per_ticket(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The lines-per-ticket histogram with headers and lines both streaming in.

    Header and line counts are stored per ticket key and batch, so lines that
    arrive before their header wait there for it.
    """
    paths = paths or StreamPaths.fresh(spark, "lines_per_ticket")
    key = quality.TICKET_KEY
    heads = read_stream(spark, sf_dir, "pos_ticket_heads", files_per_batch).select(
        *key, F.lit(1).alias("h"), F.lit(0).alias("l"))
    lines = read_stream(spark, sf_dir, "pos_ticket_lines", files_per_batch).select(
        *key, F.lit(0).alias("h"), F.lit(1).alias("l"))
    sums = [total("h"), total("l")]
    per_ticket = run_totals(heads.unionByName(lines), paths, key, sums, sums).where(F.col("h") > 0)
    n = (F.col("h") * F.greatest(F.col("l"), F.lit(1))).cast("bigint")
    return (per_ticket.groupBy(n.alias("n_lines")).agg(F.count(F.lit(1)).alias("n_tickets"))
            .orderBy("n_lines"))


def stream_unknown_items(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Every streamed ticket line whose item is not in the (static) catalogue."""
    paths = paths or StreamPaths.fresh(spark, "unknown_items")
    src = Sources(spark, sf_dir)
    catalog = (facts.item_catalog(src.item_variants, src.item_names)
               .select("model_code", "size_code", "color_code").distinct())
    lines = read_stream(spark, sf_dir, "pos_ticket_lines", files_per_batch)
    unknown = lines.join(catalog, ["model_code", "size_code", "color_code"], "left_anti").select(
        *quality.TICKET_KEY, "line_no", "model_code", "size_code", "color_code")
    run_until_caught_up(unknown.writeStream.format("parquet").option("path", paths.output), paths)
    return spark.read.parquet(paths.output)


STREAM_UNKNOWN_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT NULLIF(trim(code_1), '') AS p1, NULLIF(trim(code_2), '') AS p2, size_code, color_code
           FROM item_variants),
catalog AS (SELECT DISTINCT NULLIF(concat_ws('', p1, p2), '') AS model_code, size_code, color_code FROM v)
SELECT l.store_no, l.ticket_no, l.op_date, l.line_no, l.model_code, l.size_code, l.color_code
FROM pos_ticket_lines l
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.model_code = l.model_code AND c.size_code = l.size_code
                  AND c.color_code = l.color_code)
"""


# --- sale-row streams ----------------------------------------------------------

def stream_store_day_revenue(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running rows, units and revenue per store and sale day, late rows included."""
    paths = paths or StreamPaths.fresh(spark, "store_day_revenue")
    sales = read_stream(spark, sf_dir, "sale_rows", files_per_batch)
    return run_totals(
        sales, paths, ["store_id", "date_id"],
        [F.count(F.lit(1)).alias("n_rows"), total("units"), F.sum(line_revenue()).cast(facts.REVENUE_TYPE).alias("revenue")],
        [total("n_rows"), total("units"), total("revenue", facts.REVENUE_TYPE)])


STREAM_STORE_DAY_REVENUE_SQL = """
SELECT store_id, date_id, COUNT(*) AS n_rows, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(units * unit_price) AS DECIMAL(28,2)) AS revenue
FROM sale_rows GROUP BY ALL
"""


def lateness_band(lag_days) -> F.Column:
    return (F.when(lag_days < 0, "before_sale").when(lag_days <= 1, "on_time")
            .when(lag_days <= 30, "late").otherwise("very_late"))


def stream_late_sales(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Rows per sale month and lateness band (days from sale date to load date)."""
    paths = paths or StreamPaths.fresh(spark, "late_sales")
    sales = read_stream(spark, sf_dir, "sale_rows", files_per_batch)
    lag = F.datediff(F.to_date("loaded_at"), F.col("date_id"))
    late = sales.select(year_month("date_id").alias("sale_month"), lateness_band(lag).alias("band"), lag.alias("lag_days"))
    return run_totals(late, paths, ["sale_month", "band"],
                      [F.count(F.lit(1)).alias("n_rows"), F.max("lag_days").cast("int").alias("max_lag_days")],
                      [total("n_rows"), F.max("max_lag_days").alias("max_lag_days")])


STREAM_LATE_SALES_SQL = """
WITH s AS (SELECT CAST(year(date_id) * 100 + month(date_id) AS INTEGER) AS sale_month,
                  CAST(CAST(loaded_at AS DATE) - date_id AS INTEGER) AS lag_days FROM sale_rows)
SELECT sale_month,
       CASE WHEN lag_days < 0 THEN 'before_sale' WHEN lag_days <= 1 THEN 'on_time'
            WHEN lag_days <= 30 THEN 'late' ELSE 'very_late' END AS band,
       COUNT(*) AS n_rows, MAX(lag_days) AS max_lag_days
FROM s GROUP BY ALL
"""


SALE_COLUMNS = ["date_id", "store_id", "model_id", "units", "unit_price", "loaded_at"]


def stream_distinct_sale_rows(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Each distinct sale row once (NULLs equal), with how often it arrived."""
    paths = paths or StreamPaths.fresh(spark, "distinct_sale_rows")
    sales = read_stream(spark, sf_dir, "sale_rows", files_per_batch)
    return run_totals(sales, paths, SALE_COLUMNS, [F.count(F.lit(1)).alias("arrivals")], [total("arrivals")])


STREAM_DISTINCT_SALE_ROWS_SQL = """
SELECT date_id, store_id, model_id, units, unit_price, loaded_at, COUNT(*) AS arrivals FROM sale_rows GROUP BY ALL
"""


# --- run errors ----------------------------------------------------------------

def stream_error_alerts(spark: SparkSession, sf_dir: str, paths: StreamPaths | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Each recorded run error enriched with its (static) run-log entry."""
    paths = paths or StreamPaths.fresh(spark, "error_alerts")
    run_log = Sources(spark, sf_dir).run_log
    errors = read_stream(spark, sf_dir, "run_errors", files_per_batch)
    e = errors.select(F.col("log_id").alias("__error_log_id"), "error_text")
    joined = e.join(run_log, run_log["log_id"] == e["__error_log_id"], "left").select(
        "log_id", "started_at", "ended_at", "duration_s", "procedure_name", "step_no", "error_text")
    run_until_caught_up(joined.writeStream.format("parquet").option("path", paths.output), paths)
    return spark.read.parquet(paths.output)

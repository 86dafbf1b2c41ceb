"""Ingestion of raw files: check the declared schema, quarantine unusable rows
with a reason, write the rest partitioned for the loads that read them.

Each ingest reads its input once: kept and quarantined rows are written in one
pass to folders of their own, which are published at once as two tables,
``<table>`` and ``<table>_quarantine``. Both are partitioned by month or day;
quarantined rows have their reason in ``status``. Counts are observed during
that write and logged on the step's end call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import facts, quality
from storeledger.plans.loads import LoadContext
from storeledger.sources.tables import Sources

KEPT, QUARANTINED = "kept", "quarantined"
PART = "__part"


def write_with_quarantine(ctx: LoadContext, table: str, df: DataFrame, reason: Column,
                          partition_by: list[str], procedure: str, drop: tuple[str, ...] = ()) -> tuple[str, dict]:
    """Write ``df`` split by ``reason`` (NULL = kept); return the path and the counts.

    ``drop`` names helper columns that ``reason`` reads but the table does not keep.
    """
    status = F.col("status")
    obs = Observation(f"{table}_ingest")
    out = df.withColumn("status", F.coalesce(reason, F.lit(KEPT))).drop(*drop).observe(
        obs, F.count(F.lit(1)).alias("n_read"), F.count_if(status == KEPT).alias("n_kept"),
        F.count_if(status != KEPT).alias("n_quarantined"))
    path = ctx.warehouse.new_location(table)
    step = ctx.logger.start(procedure)
    parts = [PART, *partition_by]
    out = out.withColumn(PART, F.when(status == KEPT, KEPT).otherwise(QUARANTINED))
    out.hint("rebalance", *parts).write.mode("errorifexists").partitionBy(*parts).parquet(path)
    counts = obs.get
    ctx.logger.end(step, "Fin", n_ok=counts["n_kept"], n_failed=counts["n_quarantined"], n_warnings=0,
                   params=f"read={counts['n_read']}")
    written = {table: (KEPT, "n_kept"), f"{table}_quarantine": (QUARANTINED, "n_quarantined")}
    ctx.warehouse.publish({name: f"{path}/{PART}={part}" for name, (part, count) in written.items() if counts[count]})
    return path, counts


def kept_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col(PART) == KEPT).drop("status", PART)


def ingest_sale_rows(spark: SparkSession, sf_dir: str, ctx: LoadContext | None = None) -> DataFrame:
    """Keep sale rows with units and a calendar date (with its month); quarantine the rest."""
    ctx = ctx or LoadContext.for_session(spark)
    src = Sources(spark, sf_dir)
    rows = src.sale_rows.join(facts.date_lookup(src.calendar_days), "date_id", "left").select(
        *src.sale_rows.columns, "month_id")
    reason = (F.when(F.col("units").isNull(), "null_units")
              .when(F.col("month_id").isNull(), "unknown_date"))
    path, _ = write_with_quarantine(ctx, "sale_rows_ingested", rows, reason, ["month_id"], "ingest_sale_rows")
    return kept_rows(spark, path).select(*src.sale_rows.columns, F.col("month_id").cast("int"))


INGEST_SALE_ROWS_SQL = """
SELECT r.*, c.month_id FROM sale_rows r JOIN calendar_days c ON c.date_id = r.date_id WHERE r.units IS NOT NULL
"""


def ingest_pos_tickets(spark: SparkSession, sf_dir: str, ctx: LoadContext | None = None) -> DataFrame:
    """Keep all headers and the lines that have one; quarantine lines without a header."""
    ctx = ctx or LoadContext.for_session(spark)
    src = Sources(spark, sf_dir)
    by_month = [F.year("op_date").alias("op_year"), F.month("op_date").alias("op_month")]
    heads = src.pos_ticket_heads.select("*", *by_month)
    _, head_counts = write_with_quarantine(ctx, "pos_ticket_heads_ingested", heads, F.lit(None).cast("string"),
                                           ["op_year", "op_month"], "ingest_pos_ticket_heads")
    header_keys = src.pos_ticket_heads.select(*quality.TICKET_KEY).distinct().withColumn("__has_header", F.lit(True))
    lines = src.pos_ticket_lines.join(header_keys, quality.TICKET_KEY, "left").select(
        *src.pos_ticket_lines.columns, "__has_header", *by_month)
    reason = F.when(F.col("__has_header").isNull(), "no_header")
    _, line_counts = write_with_quarantine(ctx, "pos_ticket_lines_ingested", lines, reason,
                                           ["op_year", "op_month"], "ingest_pos_ticket_lines",
                                           drop=("__has_header",))
    rows = [("pos_ticket_heads", head_counts["n_read"], head_counts["n_kept"], head_counts["n_quarantined"]),
            ("pos_ticket_lines", line_counts["n_read"], line_counts["n_kept"], line_counts["n_quarantined"])]
    return spark.createDataFrame(rows, "table_name string, n_read bigint, n_kept bigint, n_quarantined bigint")


INGEST_POS_TICKETS_SQL = """
SELECT 'pos_ticket_heads' AS table_name, COUNT(*) AS n_read, COUNT(*) AS n_kept, CAST(0 AS BIGINT) AS n_quarantined
FROM pos_ticket_heads
UNION ALL
SELECT 'pos_ticket_lines', COUNT(*), COUNT(*) FILTER (WHERE h), COUNT(*) FILTER (WHERE NOT h)
FROM (SELECT EXISTS (SELECT 1 FROM pos_ticket_heads x WHERE x.store_no = l.store_no AND x.ticket_no = l.ticket_no
                     AND x.op_date = l.op_date) AS h FROM pos_ticket_lines l)
"""


def ingest_step_calls(spark: SparkSession, sf_dir: str, ctx: LoadContext | None = None) -> DataFrame:
    """Keep well-formed logger calls by day of call; quarantine bad kinds and ends without a step."""
    ctx = ctx or LoadContext.for_session(spark)
    calls = Sources(spark, sf_dir).step_calls.withColumn("call_date", F.to_date("called_at"))
    reason = (F.when(~F.col("call_kind").isin("start", "end") | F.col("call_kind").isNull(), "bad_kind")
              .when((F.col("call_kind") == "end") & F.col("step_ref").isNull(), "end_without_ref"))
    path, _ = write_with_quarantine(ctx, "step_calls_ingested", calls, reason, ["call_date"], "ingest_step_calls")
    written = spark.read.parquet(path)
    return written.groupBy("call_kind", "status").agg(F.count(F.lit(1)).alias("n_rows"))


INGEST_STEP_CALLS_SQL = """
SELECT call_kind,
       CASE WHEN call_kind IS NULL OR call_kind NOT IN ('start', 'end') THEN 'bad_kind'
            WHEN call_kind = 'end' AND step_ref IS NULL THEN 'end_without_ref' ELSE 'kept' END AS status,
       COUNT(*) AS n_rows
FROM step_calls GROUP BY ALL
"""


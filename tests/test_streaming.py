"""Streams over several micro-batches, with a stop and restart between batches of
new files: the final results equal the batch jobs over the whole tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from support import normalized

from storeledger.operators import logs, quality
from storeledger.plans import sales
from storeledger.sources.tables import RAW_TABLES, Sources, table_path
from storeledger.streaming import jobs as streams


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """A source folder whose lookups are copied and whose streamed tables start empty."""
    root = tempfile.mkdtemp(prefix="landing-")
    src = Sources(spark, sf001)
    for name in RAW_TABLES:
        if name not in ("sale_rows", "step_calls", "pos_ticket_heads", "pos_ticket_lines"):
            getattr(src, name).write.parquet(table_path(root, name))
    return root, src


def land(df, root, name, files):
    df.repartition(files).write.mode("append").parquet(table_path(root, name))


def fresh_paths(spark, name):
    return streams.StreamPaths.fresh(spark, name)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_sales_fact_stream_survives_a_restart(spark, sf001, landing):
    root, src = landing
    sale_rows = src.sale_rows
    cut = sale_rows.agg(F.percentile_approx("loaded_at", 0.6)).first()[0]
    paths = fresh_paths(spark, "test_sales_fact")
    land(sale_rows.where(F.col("loaded_at") <= F.lit(cut)), root, "sale_rows", 3)
    streams.stream_sales_fact(spark, root, paths, files_per_batch=1)
    # Late rows for old months arrive after the stop.
    land(sale_rows.where(F.col("loaded_at") > F.lit(cut)), root, "sale_rows", 2)
    out = streams.stream_sales_fact(spark, root, paths, files_per_batch=1)
    assert rows(out) == rows(sales.sales_fact_of(spark, sf001))
    versions = spark.read.parquet(f"{paths.output}/_versions")
    assert versions.select("run_id").distinct().count() >= 4
    # A batch leaves the months alone that it has no rows for.
    assert versions.groupBy("run_id").count().agg(F.min("count")).first()[0] < versions.select("table_name").distinct().count()


def test_step_log_stream_with_calls_out_of_order(spark, sf001, landing):
    root, src = landing
    calls = src.step_calls.withColumn("__r", F.rand(3))
    paths = fresh_paths(spark, "test_step_log")
    land(calls.where("__r < 0.5").drop("__r"), root, "step_calls", 2)
    streams.stream_step_log(spark, root, paths, files_per_batch=1)
    land(calls.where("__r >= 0.5").drop("__r"), root, "step_calls", 2)
    out = streams.stream_step_log(spark, root, paths, files_per_batch=1)
    assert rows(out) == rows(logs.step_log(src.step_calls))


def test_lines_before_headers(spark, sf001, landing):
    root, src = landing
    paths = fresh_paths(spark, "test_lines_per_ticket")
    land(src.pos_ticket_lines, root, "pos_ticket_lines", 2)
    streams.stream_lines_per_ticket(spark, root, paths, files_per_batch=1)
    land(src.pos_ticket_heads, root, "pos_ticket_heads", 2)
    out = streams.stream_lines_per_ticket(spark, root, paths, files_per_batch=1)
    assert rows(out) == rows(quality.lines_per_ticket(src.pos_ticket_heads, src.pos_ticket_lines))


def test_repeated_sale_rows_are_counted_over_batches_without_state(spark, sf001):
    root = tempfile.mkdtemp(prefix="landing-")
    some = Sources(spark, sf001).sale_rows.orderBy("loaded_at", "store_id", "model_id").limit(50).localCheckpoint()
    paths = fresh_paths(spark, "test_distinct_sale_rows")
    land(some, root, "sale_rows", 2)
    streams.stream_distinct_sale_rows(spark, root, paths, files_per_batch=1)
    land(some, root, "sale_rows", 1)
    out = streams.stream_distinct_sale_rows(spark, root, paths, files_per_batch=1)
    assert rows(out) == rows(some.unionByName(some).groupBy(*some.columns).count())
    assert not os.path.exists(f"{paths.checkpoint.removeprefix('file:')}/state")

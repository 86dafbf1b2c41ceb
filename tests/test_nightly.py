"""The nightly load from the warehouse's own tables: two nights, a restart, and what the log says."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from support import data_dir, normalized
from test_plans import plan

from storeledger.operators import dimensions as dims
from storeledger.operators import facts, logs
from storeledger.plans import nightly, sales
from storeledger.plans.loads import LoadContext
from storeledger.sources.tables import Sources

NIGHTS = [dt.datetime(2005, 2, 1), dt.datetime(2005, 2, 2)]


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("sf0.001"))


def new_warehouse(spark):
    return LoadContext.for_session(spark, name=f"test-nightly/{uuid.uuid4().hex}")


def rows(df):
    return normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()])


@pytest.fixture(scope="module")
def first_night(spark, src):
    """A load without every fifth model, into an empty warehouse."""
    ctx = new_warehouse(spark)
    nightly.nightly_load(ctx, src.with_tables(model_master=src.model_master.where("model_id % 5 != 0")), NIGHTS[0])
    return ctx


def test_second_night_starts_from_the_first(spark, src, first_night):
    models = src.model_master.where("model_id % 7 != 0")
    ctx = LoadContext.in_warehouse(first_night.warehouse)
    steps = nightly.warehouse_steps(src.with_tables(model_master=models), NIGHTS[1])
    nightly.run_nightly(ctx, steps)
    ids = {r[0] for r in src.model_master.select("model_id").collect()}
    before, now = {i for i in ids if i % 5}, {i for i in ids if i % 7}
    changes = {r["job"]: r for r in nightly.table_changes(ctx, steps, NIGHTS[1]).collect()}
    model = changes["sync_model_dim"]
    assert (model["n_rows"], model["n_inserted"], model["n_retired"]) == (
        len(before | now), len(now - before), len(before - now))
    assert changes["merge_price_fact"]["n_inserted"] == 12 * len(now - before)
    assert changes["build_item_catalog"]["n_inserted"] == 0
    stored = {r["model_id"]: r for r in ctx.warehouse.current("dim_model").collect()}
    assert {i for i, r in stored.items() if r["retired_at"] == NIGHTS[1]} == before - now
    # The summary is of this night's fact, and keeps the months that the fact no longer has.
    fact = ctx.warehouse.current("fact_sales").agg(F.sum("units")).first()[0]
    fresh = ctx.warehouse.current("fact_sales").select("month_id", "store_id", "family_id").distinct()
    kept = ctx.warehouse.current("sales_summary").join(fresh, ["month_id", "store_id", "family_id"])
    assert kept.agg(F.sum("units")).first()[0] == fact


def test_log_holds_the_true_counters_of_the_sales_load(spark, src, first_night):
    delivered = src.with_tables(model_master=src.model_master.where("model_id % 5 != 0"))
    expected = facts.load_outcome_counts(facts.counted_sale_keys(*sales.fact_inputs(delivered))).first()
    step = logs.step_log(first_night.logger.calls()).where("procedure_name = 'load_sales_fact'").first()
    assert (step["n_ok"], step["n_failed"], step["n_warnings"]) == tuple(expected)
    assert step["n_ok"] + step["n_failed"] == src.sale_rows.count()
    assert rows(nightly.RunTables(first_night).current("fact_sales").select(*facts.FACT_KEYS, "units", "revenue")) == rows(
        facts.sales_fact(*sales.fact_inputs(delivered)))


def test_restart_ends_with_the_same_tables(spark, src, first_night):
    """A run that stopped within its fact load: what it had written is replaced, finished steps are not run again."""
    delivered = src.with_tables(model_master=src.model_master.where("model_id % 5 != 0"))
    steps = nightly.warehouse_steps(delivered, NIGHTS[0])
    ctx = new_warehouse(spark)
    nightly.run_nightly(ctx, steps, only={s.job for s in steps[:7]})
    ctx.logger.start("load_sales_fact", "step=7")
    half = sales.sales_fact_of(spark, src.source_dir).where("month_id < 200301")
    half.write.partitionBy("month_id").parquet(nightly.run_location(ctx, "fact_sales"))
    again = nightly.run_nightly(nightly.resumed(ctx), nightly.warehouse_steps(delivered, NIGHTS[0])).collect()
    assert [r["step_no"] for r in again] == [7, 8, 9, 10]
    for step in steps:
        uninterrupted = nightly.RunTables(first_night).current(step.table)
        assert rows(ctx.warehouse.current(step.table)) == rows(uninterrupted), step.table


def test_tables_published_meanwhile_are_not_read(spark, first_night):
    ctx = LoadContext.in_warehouse(first_night.warehouse)
    tables = nightly.RunTables(ctx)
    seen = tables.stored["dim_family"]
    ctx.warehouse.write_new(spark.range(1), "dim_family")
    assert tables.before("dim_family", None).columns[0] == "family_id" and tables.stored["dim_family"] == seen
    ctx.warehouse.publish({"dim_family": seen})


def test_end_calls_that_tie_do_not_depend_on_their_order(spark):
    # Calls made up for the test.
    at = dt.datetime(2024, 1, 1)
    schema = "run_id long, call_no long, call_kind string, called_at timestamp_ntz, step_ref long, procedure_name string, " \
             "params string, outcome string, n_ok long, n_failed long, n_warnings long"
    start = (1, 0, "start", at, None, "load", None, None, None, None, None)
    ends = [(1, 1, "end", at, 0, None, None, o, n, f, 0) for o, n, f in
            [("Error", 9, 9), (None, 99, 9), ("Fin", 2, None), ("Fin", 2, 5), ("Fin", 1, 7)]]
    for order in (ends, ends[::-1], ends[2:] + ends[:2]):
        step = logs.step_log(spark.createDataFrame([start, *order], schema).coalesce(1)).first()
        assert (step["outcome"], step["n_ok"], step["n_failed"]) == ("Fin", 2, 5)


def test_dimension_sync_shuffles_each_side_once(spark, src):
    source = dims.model_source(src.model_master)
    dates = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("created_at", "modified_at", "retired_at")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(dims.sync_named("model", source.select("*", *dates), source, NIGHTS[0]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert text.count("Exchange hashpartitioning") == 2


def test_stored_models_are_not_shuffled(spark, src, first_night):
    tables = nightly.RunTables(LoadContext.in_warehouse(first_night.warehouse))
    source = tables.arriving("dim_model", dims.model_source(src.model_master), ["model_id"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(dims.sync_named("model", tables.before("dim_model", source), source, NIGHTS[1]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The one exchange is that of the rows that arrive.
    assert text.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in text

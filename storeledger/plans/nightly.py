"""The nightly load: every dimension, fact, summary and catalogue load, in order.

A load reads the tables that the warehouse held when it began, and those it has
published itself. So it needs no state handed in, and tables that others publish
meanwhile don't change what it computes. Each step writes to a location of its
run and publishes it when it is complete.

A run that is started again under its id skips the jobs whose latest end call
says 'Fin'. The others start from scratch and replace what they had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from storeledger.operators import dimensions as dims
from storeledger.operators import facts, logs
from storeledger.operators.merge import AUDIT_COLUMNS, action_counts
from storeledger.plans.dimensions import SOURCES
from storeledger.plans.loads import LoadContext
from storeledger.sources.buckets import bucket_count, bucketed_location, read_table, write_buckets
from storeledger.sources.tables import SCHEMAS, Sources
from storeledger.sources.warehouse import append_rows, read_if_exists

FINISHED = "Fin"


class RunTables:
    """The warehouse's tables as one run sees them."""

    def __init__(self, ctx: LoadContext):
        self.spark = ctx.warehouse.spark
        own = F.col("run_id").eqNullSafe(F.lit(ctx.logger.run_id))
        self.stored = ctx.warehouse.versions(~own)
        self.fresh = ctx.warehouse.versions(own)

    def before(self, table: str, like: DataFrame) -> DataFrame:
        """The table as it was when the run began; without rows, and with the columns of ``like``, if there was none."""
        path = self.stored.get(table)
        return read_table(self.spark, path) if path else like.where(F.lit(False))

    def buckets(self, table: str) -> int:
        """In how many buckets the table is stored, or will be if it isn't yet."""
        return bucket_count(self.stored.get(table)) or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def arriving(self, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """``rows`` divided as the bucketed ``table`` is, so that only they are shuffled when the two are merged."""
        return rows.repartition(self.buckets(table), *keys)

    def current(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.fresh.get(table) or self.stored[table])


def _row_count() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_ok")]


@dataclass(frozen=True)
class NightlyStep:
    """One job of the load.

    ``build`` computes rows, ``counters`` are taken from them while they are written, and ``table_rows``
    makes the table of them. Counters other than n_ok, n_failed and n_warnings are logged as text.
    """
    job: str
    table: str
    build: Callable[[RunTables], DataFrame]
    keys: list[str] | None = None  # None: the whole row
    counters: Callable[[], list[Column]] = _row_count
    table_rows: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)
    partition_by: tuple[str, ...] = ()
    in_buckets: bool = False  # of the keys


def _merge_step(job: str, table: str, keys: list[str], build: Callable[[RunTables], DataFrame],
                in_buckets: bool = False) -> NightlyStep:
    """A step whose rows carry the action that a merge took. Tables that grow are best kept in buckets."""
    return NightlyStep(job, table, build, keys, lambda: [*_row_count(), *action_counts()], lambda rows: rows.drop("action"),
                       in_buckets=in_buckets)


def warehouse_steps(src: Sources, as_of: dt.datetime) -> list[NightlyStep]:
    """The eleven loads of the sales warehouse, from the raw tables ``src``."""
    no_dates = [F.lit(None).cast("timestamp_ntz").alias(c) for c in AUDIT_COLUMNS]

    def dimension(name: str) -> NightlyStep:
        keys, in_buckets = dims.DIMENSIONS[name].keys, name == "model"

        def build(tables: RunTables) -> DataFrame:
            source = SOURCES[name](src)
            if in_buckets:
                source = tables.arriving(f"dim_{name}", source, keys)
            stored = tables.before(f"dim_{name}", source.select("*", *no_dates))
            return dims.sync_named(name, stored, source, as_of, with_action=True)
        return _merge_step(f"sync_{name}_dim", f"dim_{name}", keys, build, in_buckets)

    def stores(tables: RunTables) -> DataFrame:
        none = src.store_master.select(*dims.STORE_COLUMNS[:-1], F.lit(None).cast("string").alias("zone_name"), *no_dates)
        return dims.sync_store_dimension(tables.before("dim_store", none), src.store_master, src.code_lists, as_of,
                                         with_action=True)

    def sale_keys(tables: RunTables) -> DataFrame:
        return facts.counted_sale_keys(src.sale_rows, src.calendar_days, src.model_master, src.code_lists,
                                       src.store_master, by=())

    def prices(tables: RunTables) -> DataFrame:
        fresh = tables.arriving("fact_prices", facts.unpivot_prices(src.model_master), facts.PRICE_KEYS)
        return facts.merge_prices(tables.before("fact_prices", fresh), fresh, with_action=True)

    def summary(tables: RunTables) -> DataFrame:
        fresh = tables.arriving("sales_summary", facts.summarize_fact(tables.current("fact_sales")), facts.SUMMARY_KEYS)
        return facts.upsert_summary(tables.before("sales_summary", fresh), fresh, with_action=True)

    return [
        *[dimension(name) for name in ("family", "fabric", "country", "province", "month", "model")],
        _merge_step("sync_store_dim", "dim_store", ["store_id"], stores),
        NightlyStep("load_sales_fact", "fact_sales", sale_keys, facts.FACT_KEYS, facts.outcome_counters,
                    facts.counted_fact, ("month_id",)),
        _merge_step("merge_price_fact", "fact_prices", facts.PRICE_KEYS, prices, in_buckets=True),
        _merge_step("upsert_sales_summary", "sales_summary", facts.SUMMARY_KEYS, summary, in_buckets=True),
        NightlyStep("build_item_catalog", "item_catalog",
                    lambda tables: facts.item_catalog(src.item_variants, src.item_names)),
    ]


def finished_jobs(ctx: LoadContext) -> set[str]:
    """Jobs of this run whose latest step ended with 'Fin'."""
    steps = logs.step_log(ctx.logger.calls()).where(F.col("ended_at").isNotNull())
    latest = steps.groupBy("procedure_name").agg(F.max_by("outcome", "step_no").alias("outcome"))
    return {r["procedure_name"] for r in latest.where(F.col("outcome") == FINISHED).collect()}


def run_location(ctx: LoadContext, table: str) -> str:
    """Where this run writes a table. A job that is done again replaces what it left there."""
    return f"{ctx.warehouse.location(table)}/run-{ctx.logger.run_id}"


def _load(ctx: LoadContext, step: NightlyStep, tables: RunTables) -> dict:
    """Write and publish the step's table; return its counters."""
    counted = Observation(step.job)
    rows = step.table_rows(step.build(tables).observe(counted, *step.counters()))
    if step.partition_by:
        rows = rows.hint("rebalance", *step.partition_by)
    path = run_location(ctx, step.table)
    if step.in_buckets:
        path = bucketed_location(path, step.keys, tables.buckets(step.table))
        write_buckets(rows, path)
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*step.partition_by).parquet(path)
    ctx.warehouse.publish({step.table: path}, ctx.logger.run_id)
    tables.fresh[step.table] = path
    return counted.get


def run_nightly(ctx: LoadContext, steps: list[NightlyStep], only: set[str] | None = None) -> DataFrame:
    """Run the steps in order; return (step_no, job, n_rows, outcome) for each step run now.

    Jobs already finished in this run are skipped. A failing job is logged
    and its whole error text added to the ``run_errors`` table, then the error
    is raised again: later jobs do not start and the scheduler sees the failure.
    """
    done = finished_jobs(ctx)
    tables = RunTables(ctx)
    rows = []
    for step_no, step in enumerate(steps):
        if step.job in done or (only is not None and step.job not in only):
            continue
        logged = ctx.logger.start(step.job, f"step={step_no}")
        try:
            counts = _load(ctx, step, tables)
        except Exception as exc:
            text = str(exc) or type(exc).__name__
            ctx.logger.end(logged, "Error", n_ok=0, n_failed=1, n_warnings=0)
            append_rows(tables.spark, ctx.warehouse.location("run_errors"), [(ctx.logger.entry_id(logged), text)],
                        SCHEMAS["run_errors"])
            raise
        outcome = {name: counts.pop(name, 0) for name in ("n_ok", "n_failed", "n_warnings")}
        ctx.logger.end(logged, FINISHED, **outcome, params=";".join(f"{k}={v}" for k, v in counts.items()) or None)
        rows.append((step_no, step.job, tables.current(step.table).count(), FINISHED))
    return tables.spark.createDataFrame(rows, "step_no int, job string, n_rows bigint, outcome string")


def nightly_load(ctx: LoadContext, src: Sources, as_of: dt.datetime) -> DataFrame:
    """Bring all tables of the warehouse up to date with the raw tables ``src``."""
    return run_nightly(ctx, warehouse_steps(src, as_of))


def resumed(ctx: LoadContext) -> LoadContext:
    """A context that goes on with the run of ``ctx`` from what its log says."""
    return LoadContext.in_warehouse(ctx.warehouse, ctx.logger.run_id)


def table_changes(ctx: LoadContext, steps: list[NightlyStep], as_of: dt.datetime) -> DataFrame:
    """What a finished run did to each table: its rows, those with new keys, and those retired at ``as_of``."""
    tables = RunTables(ctx)
    rows = []
    for step_no, step in enumerate(steps):
        now = tables.current(step.table)
        keys = step.keys or now.columns
        before = tables.before(step.table, now).select(*[F.col(k).alias(f"old_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys])
        added = now.select(*keys).join(before, same, "left_anti").count()
        retired = F.col("retired_at") == F.lit(as_of).cast("timestamp_ntz") if "retired_at" in now.columns else F.lit(False)
        counts = now.agg(F.count(F.lit(1)).alias("n"), F.count_if(retired).alias("retired")).first()
        rows.append((step_no, step.job, counts["n"], added, counts["retired"]))
    return tables.spark.createDataFrame(
        rows, "step_no int, job string, n_rows bigint, n_inserted bigint, n_retired bigint")


def run_outcomes(ctx: LoadContext) -> DataFrame:
    """Every step that the run started: (step_no, job, outcome, error_text), the whole text for failed ones."""
    steps = logs.step_log(ctx.logger.calls()).select(
        F.col("step_no").cast("int").alias("step_no"), F.col("procedure_name").alias("job"), "outcome",
        (F.lit(ctx.logger.entry_id(0)) + F.col("step_no")).alias("log_id"))
    errors = read_if_exists(ctx.warehouse.spark, ctx.warehouse.location("run_errors"))
    if errors is None:
        return steps.select("step_no", "job", "outcome", F.lit(None).cast("string").alias("error_text"))
    return steps.join(errors, "log_id", "left").select("step_no", "job", "outcome", "error_text")

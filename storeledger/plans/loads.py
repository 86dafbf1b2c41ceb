"""Running a load as a logged, written step.

Each load computes its next table as a DataFrame, writes it to a fresh
location in the warehouse, and logs a start and an end call with the counts it
observed while writing (``DataFrame.observe``, so counting costs no extra pass
over the data).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.merge import action_counts
from storeledger.sources.steplog import StepLogger
from storeledger.sources.warehouse import Warehouse, write_partitioned


@dataclass
class LoadContext:
    """Where a load writes its tables and logs its steps."""
    warehouse: Warehouse
    logger: StepLogger

    @classmethod
    def for_session(cls, spark: SparkSession, run_id: int | None = None, name: str = "warehouse") -> "LoadContext":
        return cls.in_warehouse(Warehouse.from_session(spark, name), run_id)

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse, run_id: int | None = None) -> "LoadContext":
        """A run of its own, or the one with ``run_id`` again."""
        return cls(warehouse, StepLogger(warehouse.spark, warehouse.location("load_calls"), run_id))


def publish_sync(ctx: LoadContext, table: str, next_state: DataFrame, procedure: str,
                 params: str | None = None) -> DataFrame:
    """Write a synced table (with an ``action`` column) to a new location and log
    inserted, updated and retired counts on the step's end call."""
    step = ctx.logger.start(procedure, params)
    obs = Observation(f"{table}_sync")
    observed = next_state.observe(obs, *action_counts(), F.count(F.lit(1)).alias("n_rows"))
    out = ctx.warehouse.write_new(observed.drop("action"), table)
    m = obs.get
    ctx.logger.end(step, "Fin", n_ok=m["n_rows"], n_failed=0, n_warnings=0,
                   params=f"inserted={m['n_insert']};updated={m['n_update']};retired={m['n_retire']}")
    return out


def publish_table(ctx: LoadContext, table: str, df: DataFrame, procedure: str, params: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new location of ``table`` and log the rows written."""
    step = ctx.logger.start(procedure, params)
    obs = Observation(f"{table}_rows")
    out = ctx.warehouse.write_new(df.observe(obs, F.count(F.lit(1)).alias("n_rows")), table, partition_by)
    ctx.logger.end(step, "Fin", n_ok=obs.get["n_rows"], n_failed=0, n_warnings=0)
    return out


def write_by_month(ctx: LoadContext, tables: dict[str, DataFrame], month: str, procedure: str) -> dict[str, DataFrame]:
    """Write tables that belong together to new locations, divided by ``month``, and publish them at once.

    What was published before stays whole until then, so a rerun after a stop leaves no doubled months.
    """
    step = ctx.logger.start(procedure)
    paths, counts = {name: ctx.warehouse.new_location(name) for name in tables}, {}
    for name, rows in tables.items():
        counted = Observation(name)
        write_partitioned(rows.observe(counted, F.count(F.lit(1)).alias("n")), paths[name], [month])
        counts[name] = counted.get["n"]
    ctx.warehouse.publish(paths)
    ctx.logger.end(step, "Fin", n_ok=next(iter(counts.values())), params=";".join(f"{k}={v}" for k, v in counts.items()))
    # The declared columns hold even where a table without rows left no files to read them from.
    return {name: ctx.warehouse.spark.read.schema(rows.schema).parquet(paths[name]).select(*rows.columns)
            for name, rows in tables.items()}


def write_sales_fact(fact: DataFrame, path: str, replace_months: bool = False) -> None:
    """Write the fact partitioned by month.

    The default appends, as the legacy load did (so a rerun doubles it);
    ``replace_months`` swaps exactly the months present in ``fact`` and keeps
    the rest, so a rerun after a stop leaves no doubled month.
    """
    write_partitioned(fact, path, ["month_id"], replace=replace_months)

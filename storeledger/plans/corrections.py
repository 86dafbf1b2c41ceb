"""Corrections of models and stores: restating the stored sales fact, and keeping what the masters overwrite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storeledger.operators import facts, history, restate
from storeledger.plans.loads import LoadContext
from storeledger.plans.sales import fact_inputs
from storeledger.sources.tables import Sources
from storeledger.sources.warehouse import write_partitioned

FACT, SET_ASIDE = "fact_sales", "sales_set_aside"
MODEL_ATTRIBUTES = ["model_name", "season", "family_id", "fabric_id"]


def _publish(ctx: LoadContext, fact: DataFrame, set_aside: DataFrame, procedure: str, gathered: bool = False) -> DataFrame:
    """Write the fact and the sales it drops, publish both at once, and return the fact as written."""
    step = ctx.logger.start(procedure)
    paths = {name: ctx.warehouse.new_location(name) for name in (FACT, SET_ASIDE)}
    kept, dropped = Observation(FACT), Observation(SET_ASIDE)
    write_partitioned(fact.observe(kept, F.count(F.lit(1)).alias("n")), paths[FACT], ["month_id"], gathered=gathered)
    set_aside.observe(dropped, F.count(F.lit(1)).alias("n")).write.parquet(paths[SET_ASIDE])
    ctx.warehouse.publish(paths)
    ctx.logger.end(step, "Fin", n_ok=kept.get["n"], n_failed=dropped.get["n"])
    return ctx.warehouse.spark.read.schema(fact.schema).parquet(paths[FACT]).select(*fact.columns)


def load_fact_and_set_aside(ctx: LoadContext, src: Sources) -> DataFrame:
    """Load the sales fact, and keep the sale rows it drops as a table to try again after corrections."""
    inputs = fact_inputs(src)
    return _publish(ctx, facts.sales_fact(*inputs), restate.set_aside_sales(*inputs), "load_fact_and_set_aside")


def restate_sales_fact(ctx: LoadContext, src: Sources) -> DataFrame:
    """Bring the warehouse's fact in line with the models and stores of ``src``; ``status`` tells what changed.

    The fact and the sales set aside become current together. A run that stops before that
    has changed nothing, so it can simply be started again.
    """
    sales, *lookups = fact_inputs(src)
    stored, set_aside = ctx.warehouse.current(FACT), ctx.warehouse.current(SET_ASIDE)
    if stored is None or set_aside is None:
        raise ValueError("there is no fact with its set-aside sales yet; load_fact_and_set_aside makes them")
    return _publish(ctx, restate.restated_fact(stored, set_aside, *lookups),
                    restate.restated_set_aside(stored, set_aside, sales, *lookups), "restate_sales_fact", gathered=True)


def model_history_sales(ctx: LoadContext, snapshots: list[tuple[dt.date, DataFrame]], sales: DataFrame) -> DataFrame:
    """Store every version of the models in ``snapshots`` as the table ``model_history``, and report its sales."""
    versions = ctx.warehouse.write_new(history.versions(snapshots, "model_id", MODEL_ATTRIBUTES), "model_history")
    return history.sales_by_version(versions, sales)

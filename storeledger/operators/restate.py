"""Bringing a stored sales fact in line with corrected models and stores.

A stored row needs no sale row to change its keys: its month, store and model
say which corrected lookups apply. Single sales are read again only where they
cross the border of the fact: those set aside that now pass every lookup, and
those counted before that no longer do.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.dealing import tasks_for
from storeledger.operators.facts import (FACT_KEYS, REVENUE_TYPE, date_lookup, model_lookup, sales_fact, store_lookup)

#: What the lookups of a model and of a store say about a fact row.
CORRECTED = ["country_id", "province_id", "family_id", "fabric_id"]
GRAIN = ["month_id", "store_id", "model_id"]
STATUSES = ["same", "moved", "new"]
#: A month of a restated fact is cut into one more slice for so many tasks, since a fact has a few dozen months.
TASKS_PER_SLICE = 18


def _unknown(rows: DataFrame, lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each lookup, the keys of ``rows`` that it doesn't know."""
    return {key: rows.select(key).distinct().join(lookup.select(key), key, "left_anti") for key, lookup in lookups.items()}


def _with_unknown(rows: DataFrame, unknown: dict[str, DataFrame]) -> DataFrame:
    """The rows that have one of the unknown keys, or none at all.

    Every task gets the unknown keys, each of them once, so the rows stay where they are.
    """
    columns, fails = rows.columns, []
    for key, values in unknown.items():
        rows = rows.join(F.broadcast(values.select(key, F.lit(True).alias(f"__{key}_unknown"))), key, "left")
        fails += [F.col(key).isNull(), F.col(f"__{key}_unknown").isNotNull()]
    return rows.where(reduce(or_, fails)).select(*columns)


def set_aside_sales(sales: DataFrame, calendar: DataFrame, models: DataFrame, code_lists: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """The sale rows that the sales fact drops, repeats included."""
    lookups = {"date_id": date_lookup(calendar), "model_id": model_lookup(models, code_lists),
               "store_id": store_lookup(stores, code_lists)}
    return _with_unknown(sales, _unknown(sales, lookups))


def restated_fact(stored: DataFrame, set_aside: DataFrame, calendar: DataFrame, models: DataFrame,
                  code_lists: DataFrame, stores: DataFrame) -> DataFrame:
    """The fact under the given lookups, each row with its ``status``.

    ``stored`` and ``set_aside`` together hold every sale once. A row is 'same' if all its keys were
    stored, 'moved' if its month, store and model were, under other keys, and 'new' otherwise.
    """
    before = stored.select(*GRAIN, "units", "revenue", *[F.col(c).alias(f"old_{c}") for c in CORRECTED])
    now = before.join(model_lookup(models, code_lists), "model_id").join(store_lookup(stores, code_lists), "store_id")
    unchanged = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in CORRECTED])
    kept = now.select(*FACT_KEYS, "units", "revenue", F.when(unchanged, 0).otherwise(1).alias("change"))
    loaded = sales_fact(set_aside, calendar, models, code_lists, stores).withColumn("change", F.lit(2))
    # Dealt by month once, large tables in several slices of each: adding up and writing by month keep that order.
    n_tasks = tasks_for(stored)
    part = F.pmod(F.hash("store_id", "model_id"), F.lit(n_tasks // TASKS_PER_SLICE + 1)).alias("slice")
    rows = kept.unionByName(loaded).select("*", part).repartition(n_tasks, "month_id", "slice")
    return rows.groupBy("slice", *FACT_KEYS).agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.get(F.array(*map(F.lit, STATUSES)), F.min("change")).alias("status")).drop("slice")


def restated_set_aside(stored: DataFrame, set_aside: DataFrame, sales: DataFrame, calendar: DataFrame, models: DataFrame,
                       code_lists: DataFrame, stores: DataFrame) -> DataFrame:
    """The sale rows that drop under the given lookups.

    These are the ones set aside that still drop, and those of ``sales`` behind stored rows whose model or
    store no longer passes. The calendar must be the one that the stored fact was loaded with.
    """
    unknown = _unknown(stored, {"model_id": model_lookup(models, code_lists), "store_id": store_lookup(stores, code_lists)})
    gone = _with_unknown(stored.select(*GRAIN), unknown)
    uncounted = (_with_unknown(sales, unknown).join(date_lookup(calendar), "date_id")
                 .join(gone, GRAIN, "left_semi").select(*sales.columns))
    return set_aside_sales(set_aside, calendar, models, code_lists, stores).unionByName(uncounted)

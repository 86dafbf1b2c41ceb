"""Dimension loads: sync each dimension from its source snapshot, write the next
version to a new location, and log the step with its action counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from storeledger.operators import dimensions as dims
from storeledger.plans.loads import LoadContext, publish_sync

SOURCES = {
    "family": lambda src: dims.family_source(src.code_lists),
    "fabric": lambda src: dims.fabric_source(src.code_lists),
    "country": lambda src: dims.country_source(src.code_lists),
    "province": lambda src: dims.province_source(src.code_lists),
    "month": lambda src: dims.month_source(src.calendar_days),
    "model": lambda src: dims.model_source(src.model_master),
}


def load_dimension(ctx: LoadContext, name: str, stored: DataFrame, source: DataFrame,
                   as_of: dt.datetime | None, **options) -> DataFrame:
    """Sync ``stored`` with ``source`` and publish it as the next ``dim_<name>``."""
    next_state = dims.sync_named(name, stored, source, as_of, with_action=True, **options)
    return publish_sync(ctx, f"dim_{name}", next_state, f"sync_{name}_dim", f"as_of={as_of}")


def load_store_dimension(ctx: LoadContext, stored: DataFrame, stores: DataFrame, code_lists: DataFrame,
                         as_of: dt.datetime | None) -> DataFrame:
    next_state = dims.sync_store_dimension(stored, stores, code_lists, as_of, with_action=True)
    return publish_sync(ctx, "dim_store", next_state, "sync_store_dim", f"as_of={as_of}")


def replay_snapshots(ctx: LoadContext, name: str, start: DataFrame,
                     snapshots: Iterable[tuple[dt.datetime, DataFrame]]) -> DataFrame:
    """Apply a dimension load to successive snapshots in order; return the final state.

    Each intermediate state is written before the next load reads it, which
    keeps every plan one join deep instead of growing with the history.
    """
    state = start
    for as_of, snapshot in snapshots:
        state = load_dimension(ctx, name, state, snapshot, as_of)
    return state

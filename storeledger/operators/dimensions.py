"""The warehouse's seven dimensions and the sources they are synced from."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.merge import as_of_literal, checked_keys, sync_dimension
from storeledger.operators.quality import zone_bridge
from storeledger.sources import codes


@dataclass(frozen=True)
class DimensionSpec:
    keys: list[str]
    attrs: list[str]
    insert_attrs: list[str] | None = None
    key_type: str = "string"
    extra: dict = field(default_factory=dict)


DIMENSIONS: dict[str, DimensionSpec] = {
    "family": DimensionSpec(["family_id"], ["family_name"]),
    "fabric": DimensionSpec(["fabric_id"], ["fabric_name"]),
    "country": DimensionSpec(["country_id"], ["country_name"]),
    "province": DimensionSpec(["province_id"], ["province_name", "country_id"]),
    "month": DimensionSpec(["month_id"], ["year_num", "month_num", "month_name"], key_type="int"),
    # New models enter without a season; it arrives with the first later update.
    "model": DimensionSpec(["model_id"], ["model_name", "season", "family_id", "fabric_id"],
                           insert_attrs=["model_name", "family_id", "fabric_id"], key_type="bigint"),
}

STORE_COLUMNS = ["store_id", "store_name", "store_type", "province_code", "salesperson", "zone_name"]
ZONE_NAME_WIDTH = 25


def family_source(code_lists: DataFrame) -> DataFrame:
    return codes.families(code_lists)


def fabric_source(code_lists: DataFrame) -> DataFrame:
    return codes.fabrics(code_lists)


def country_source(code_lists: DataFrame) -> DataFrame:
    return codes.countries(code_lists)


def province_source(code_lists: DataFrame) -> DataFrame:
    return codes.provinces(code_lists)


def month_source(calendar: DataFrame) -> DataFrame:
    return calendar.select("month_id", "year_num", "month_num", "month_name").distinct()


def model_source(models: DataFrame) -> DataFrame:
    return models.select("model_id", "model_name", "season", "family_id", "fabric_id")


def sync_named(name: str, dim: DataFrame, src: DataFrame, as_of: dt.datetime | None,
               with_action: bool = False, **options) -> DataFrame:
    spec = DIMENSIONS[name]
    return sync_dimension(dim, src, spec.keys, spec.attrs, as_of, insert_attrs=spec.insert_attrs,
                          with_action=with_action, **options)


def store_zone_status(stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every store with its count of listed zone elements and, when that count
    is one, the zone's full name."""
    per_store = (zone_bridge(stores, code_lists).groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("zone_rows"), F.max("zone_name").alias("zone_name")))
    return (stores.select(*STORE_COLUMNS[:-1]).join(per_store, "store_id", "left")
            .select(*STORE_COLUMNS[:-1], F.coalesce("zone_rows", F.lit(0)).alias("zone_rows"), "zone_name"))


def sync_store_dimension(dim: DataFrame, stores: DataFrame, code_lists: DataFrame,
                         as_of: dt.datetime | None, with_action: bool = False) -> DataFrame:
    """Upsert single-zone stores and retire stores gone from the raw store table.

    A store whose listed zone elements number exactly one is the source row,
    its zone name cut to 25 characters. Matched stores are overwritten and
    stamped modified even when nothing changed; new ones are inserted. A stored
    store missing from the raw table is retired; one still present but not
    single-zone is left as it is. One full outer join against all raw stores
    decides every case.
    """
    stamp = as_of_literal(as_of)
    s = checked_keys(store_zone_status(stores, code_lists), ["store_id"], "__raw", "store_master").alias("s")
    d = dim.select(*STORE_COLUMNS, "created_at", "modified_at", "retired_at").withColumn(
        "__dim", F.lit(True)).alias("d")
    joined = d.join(s, "store_id", "full_outer")
    in_dim = F.col("d.__dim").isNotNull()
    in_raw = F.col("s.__raw").isNotNull()
    single = in_raw & (F.col("s.zone_rows") == 1)
    matched, inserted, retired = in_dim & single, ~in_dim & single, in_dim & ~in_raw

    def value(c: str):
        new = F.substring(F.col(f"s.{c}"), 1, ZONE_NAME_WIDTH) if c == "zone_name" else F.col(f"s.{c}")
        return F.when(single, new).otherwise(F.col(f"d.{c}")).alias(c)

    cols = [
        "store_id", *[value(c) for c in STORE_COLUMNS[1:]],
        F.when(inserted, stamp).otherwise(F.col("d.created_at")).alias("created_at"),
        F.when(matched, stamp).when(inserted, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col("d.modified_at")).alias("modified_at"),
        F.when(retired, stamp).when(inserted, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col("d.retired_at")).alias("retired_at"),
    ]
    if with_action:
        cols.append(F.when(matched, "update").when(inserted, "insert").when(retired, "retire")
                    .otherwise("keep").alias("action"))
    return joined.where(in_dim | single).select(*cols)

"""Facts and derived tables of the sales warehouse.

Sales meet the calendar, product and geography lookups. Every lookup is keyed
by a unique id (date, model, store, code), so the fact's seven-key grain is
functionally the (month, store, model) grain: the jobs aggregate sale rows to
that grain first (map-side partial aggregation, one shuffle of partial sums)
and join the growing product and store lookups afterwards, on far fewer rows.
A hot store or model collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.expressions import concat_skip_null, line_revenue, trim_to_null, year_month
from storeledger.operators.merge import upsert
from storeledger.sources import codes

FACT_KEYS = ["month_id", "country_id", "province_id", "store_id", "family_id", "fabric_id", "model_id"]
REVENUE_TYPE = "decimal(28,2)"
UNKNOWN_FABRIC = "0"


# --- lookups -----------------------------------------------------------------


def date_lookup(calendar: DataFrame) -> DataFrame:
    """date_id -> month_id; a date missing from the calendar drops its sale."""
    return calendar.select("date_id", "month_id")


def model_lookup(models: DataFrame, code_lists: DataFrame) -> DataFrame:
    """model_id -> family_id (must be listed), fabric_id (listed code, else '0')."""
    listed_fabrics = codes.fabrics(code_lists).select(F.col("fabric_id").alias("listed_fabric"))
    return (models.select("model_id", "family_id", "fabric_id")
            .join(codes.families(code_lists).select("family_id"), "family_id")
            .join(listed_fabrics, F.col("fabric_id") == F.col("listed_fabric"), "left")
            .select("model_id", "family_id",
                    F.coalesce("listed_fabric", F.lit(UNKNOWN_FABRIC)).alias("fabric_id")))


def store_lookup(stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """store_id -> province_id (listed), country_id (the province's parent, listed)."""
    geography = (codes.provinces(code_lists)
                 .join(codes.countries(code_lists).select("country_id"), "country_id")
                 .select("province_id", "country_id"))
    return (stores.select("store_id", F.col("province_code").alias("province_id"))
            .join(geography, "province_id")
            .select("store_id", "province_id", "country_id"))


def _finish_measures(df: DataFrame) -> DataFrame:
    return (df.withColumn("units", F.col("units").cast("bigint"))
            .withColumn("revenue", F.col("revenue").cast(REVENUE_TYPE)))


def sales_by_month_store_model(sales: DataFrame, calendar: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Sale rows with a calendar date, summed to (month_id, store_id, model_id)."""
    rows = (sales.select("date_id", "store_id", "model_id", "units", "unit_price")
            .join(date_lookup(calendar), "date_id"))
    return rows.groupBy("month_id", "store_id", "model_id").agg(
        F.sum("units").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        *(extra or []))


def sales_fact(sales: DataFrame, calendar: DataFrame, models: DataFrame,
               code_lists: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales fact over all sales history.

    One row per (month, country, province, store, family, fabric, model) of the
    sale rows that pass every lookup; units = sum of units, revenue = sum of
    units x unit price (NULL-skipping; NULL when there is nothing to sum). An
    unlisted or NULL fabric becomes '0'; any other failed lookup drops the row.
    """
    grain = sales_by_month_store_model(sales, calendar)
    fact = (grain.join(model_lookup(models, code_lists), "model_id")
            .join(store_lookup(stores, code_lists), "store_id"))
    return _finish_measures(fact.select(*FACT_KEYS, "units", "revenue"))


def added_facts(rows: DataFrame) -> DataFrame:
    """One row for each key of fact rows that count different sales."""
    return _finish_measures(rows.groupBy(*FACT_KEYS).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def model_standing(models: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every model with its family, its fabric (listed code, else '0') and why its sales drop (``model_fault``)."""
    families = codes.families(code_lists).select("family_id", F.lit(True).alias("__listed"))
    fabrics = codes.fabrics(code_lists).select(F.col("fabric_id").alias("listed_fabric"))
    return (models.select("model_id", "family_id", "fabric_id")
            .join(families, "family_id", "left")
            .join(fabrics, F.col("fabric_id") == F.col("listed_fabric"), "left")
            .select("model_id", "family_id", F.coalesce("listed_fabric", F.lit(UNKNOWN_FABRIC)).alias("fabric_id"),
                    F.when(F.col("__listed").isNull(), "unknown_family").otherwise("").alias("model_fault")))


def store_standing(stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every store with its province, its country and why its sales drop (``store_fault``)."""
    provinces = codes.provinces(code_lists).select("province_id", "country_id", F.lit(True).alias("__province"))
    countries = codes.countries(code_lists).select("country_id", F.lit(True).alias("__country"))
    return (stores.select("store_id", F.col("province_code").alias("province_id"))
            .join(provinces, "province_id", "left").join(countries, "country_id", "left")
            .select("store_id", "province_id", "country_id",
                    F.when(F.col("__province").isNull(), "unknown_province")
                    .when(F.col("__country").isNull(), "unknown_country").otherwise("").alias("store_fault")))


def counted_sale_keys(sales: DataFrame, calendar: DataFrame, models: DataFrame,
                      code_lists: DataFrame, stores: DataFrame, by: tuple[str, ...] = ("sale_month",)) -> DataFrame:
    """Per (month_id, store_id, model_id) of the sale rows, and the columns ``by``: row and NULL counts,
    and why the fact drops them (``reason`` NULL when the rows count).

    The reasons are tested in order: unknown date, model, family, store,
    province, country; the first failure wins.
    """
    # Only the calendar, which does not grow, meets single sale rows.
    cal = date_lookup(calendar).withColumn("__date_ok", F.lit(True))
    months = sales.join(cal, "date_id", "left").withColumn("sale_month", year_month("date_id"))
    keys = months.groupBy(*by, "month_id", "__date_ok", "store_id", "model_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        F.count_if(F.col("units").isNull() | F.col("unit_price").isNull()).alias("n_null_measure"))
    joined = (keys.join(model_standing(models, code_lists), "model_id", "left")
              .join(store_standing(stores, code_lists), "store_id", "left"))
    reason = (F.when(F.col("__date_ok").isNull(), "unknown_date")
              .when(F.col("model_fault").isNull(), "unknown_model").when(F.col("model_fault") != "", F.col("model_fault"))
              .when(F.col("store_fault").isNull(), "unknown_store").when(F.col("store_fault") != "", F.col("store_fault")))
    return joined.select(*by, "month_id", "store_id", "model_id", "family_id", "fabric_id", "province_id", "country_id",
                         "n_rows", "units", "revenue", "n_null_measure", reason.alias("reason"))


def counted_fact(keys: DataFrame) -> DataFrame:
    """The sales fact from ``counted_sale_keys(..., by=())``, whose rows are the fact's and those it drops."""
    return _finish_measures(keys.where(F.col("reason").isNull()).select(*FACT_KEYS, "units", "revenue"))


def dropped_sales(keys: DataFrame) -> DataFrame:
    """Rows the fact drops, per reason and month of the sale date."""
    return (keys.where(F.col("reason").isNotNull())
            .groupBy("reason", "sale_month")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("units").cast("bigint").alias("units")))


def outcome_counters() -> list[Column]:
    """Over ``counted_sale_keys``: rows loaded, rows rejected, loaded rows carrying a warning
    (NULL units or price, or a fabric that became '0'). For ``observe`` or ``agg``."""
    ok = F.col("reason").isNull()
    warn = F.when(F.col("fabric_id") == UNKNOWN_FABRIC, F.col("n_rows")).otherwise(F.col("n_null_measure"))
    return [F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("bigint").alias(name)
            for name, which, n in (("n_ok", ok, F.col("n_rows")), ("n_failed", ~ok, F.col("n_rows")),
                                   ("n_warnings", ok, warn))]


def load_outcome_counts(keys: DataFrame) -> DataFrame:
    """One row with the ``outcome_counters``."""
    return keys.agg(*outcome_counters())


def sales_fact_diff(stored: DataFrame, fresh: DataFrame, how: str = "inner") -> DataFrame:
    """Stored measures beside recomputed ones at the fact grain.

    ``changed`` is true when units or revenue differ, two NULLs counting equal.
    ``how='full'`` also shows keys that are new or have vanished.
    """
    o = stored.select(*FACT_KEYS, F.col("units").alias("old_units"), F.col("revenue").alias("old_revenue"))
    n = fresh.select(*FACT_KEYS, F.col("units").alias("new_units"), F.col("revenue").alias("new_revenue"))
    joined = o.join(n, FACT_KEYS, "full_outer" if how == "full" else how)
    changed = ~(F.col("old_units").eqNullSafe(F.col("new_units"))
                & F.col("old_revenue").eqNullSafe(F.col("new_revenue")))
    return joined.select(*FACT_KEYS, "old_units", "new_units", "old_revenue", "new_revenue",
                         changed.alias("changed"))


# --- prices ------------------------------------------------------------------

# Tariffs of the price list, with their ids: regular = 1, promo = 2, clearance = 3.
TARIFFS = {"regular": 1, "promo": 2, "clearance": 3}
PRICED_COUNTRIES = (1, 2, 3, 4)


def price_column(tariff: str, country: int) -> str:
    return f"price_{tariff}_country{country}"


def unpivot_by_template(df: DataFrame, ids: list[str], template: str,
                        axes: dict[str, dict[str, int]], value: str) -> DataFrame:
    """Reshape columns named by ``template`` into rows, one per combination of axes.

    ``axes`` maps each template field to {name in the column: id}. It is one
    scan and one Expand; NULL values stay as rows.
    """
    combos = [{}]
    for field, members in axes.items():
        combos = [dict(c, **{field: (name, ident)}) for c in combos for name, ident in members.items()]
    stacked = F.explode(F.array(*[
        F.struct(*[F.lit(ident).alias(f"{field}_id") for field, (_, ident) in combo.items()],
                 F.col(template.format(**{f: n for f, (n, _) in combo.items()})).alias(value))
        for combo in combos]))
    return df.select(*ids, stacked.alias("__cell")).select(*ids, "__cell.*")


def unpivot_prices(models: DataFrame) -> DataFrame:
    """Twelve wide tariff prices -> (model_id, country_id, tariff_id, price)."""
    out = unpivot_by_template(
        models, ["model_id"], "price_{tariff}_country{country}",
        {"country": {str(c): c for c in PRICED_COUNTRIES}, "tariff": TARIFFS}, "price")
    return out.select("model_id", F.col("country_id").cast("int"), F.col("tariff_id").cast("int"), "price")


PRICE_KEYS = ["model_id", "country_id", "tariff_id"]


def merge_prices(stored: DataFrame, fresh: DataFrame, with_action: bool = False) -> DataFrame:
    """Upsert fresh prices into the price fact; a NULL fresh price overwrites; no deletes."""
    return upsert(stored, fresh.select(*PRICE_KEYS, "price"), PRICE_KEYS, with_action=with_action)


# --- summary -----------------------------------------------------------------

SUMMARY_KEYS = ["month_id", "store_id", "family_id"]


def summarize_fact(fact: DataFrame) -> DataFrame:
    """Units and revenue of the sales fact per (month, store, family)."""
    return _finish_measures(fact.groupBy(*SUMMARY_KEYS).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def upsert_summary(stored: DataFrame, fresh: DataFrame, with_action: bool = False) -> DataFrame:
    """A matched key's measures are replaced, so rerunning on the output is a no-op."""
    return upsert(stored.select(*SUMMARY_KEYS, "units", "revenue"),
                  fresh.select(*SUMMARY_KEYS, "units", "revenue"), SUMMARY_KEYS, with_action=with_action)


# --- item catalogue ------------------------------------------------------------

def item_catalog(variants: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct (model_code, size_code, color_code, item_name) of the legacy item files.

    Both code parts are trimmed, an all-blank part is NULL and never matches a
    name; the model code is the trimmed parts joined, NULL parts contributing
    nothing. A model with two names gives two rows, with none a NULL name.
    """
    v = variants.select(trim_to_null("code_1").alias("part_1"), trim_to_null("code_2").alias("part_2"),
                        "size_code", "color_code").distinct()
    n = names.select(trim_to_null("code_1").alias("part_1"), trim_to_null("code_2").alias("part_2"),
                     "item_name").distinct()
    return (v.join(n, ["part_1", "part_2"], "left")
            .select(concat_skip_null("part_1", "part_2").alias("model_code"),
                    "size_code", "color_code", "item_name")
            .distinct())

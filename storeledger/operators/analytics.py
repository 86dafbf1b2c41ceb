"""Reports over the sales fact and the point-of-sale feed.

Most reports start from a pre-aggregated grain (the fact, or sale rows summed
per month, store and model) and join lookups afterwards, so the wide, skewed
sale rows are shuffled once as partial sums. Rankings use a row-number window
with a rank filter, which Spark turns into a per-partition group limit before
the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.expressions import line_revenue, shop_number_sliced, year_month
from storeledger.operators.dealing import tasks_for
from storeledger.operators.facts import (
    PRICED_COUNTRIES,
    TARIFFS,
    date_lookup,
    model_lookup,
    price_column,
    store_lookup,
)
from storeledger.operators.quality import PLACEHOLDER_MODEL, TICKET_KEY, zone_bridge
from storeledger.sources import codes

_LEVELS = {0: "family", 1: "country", 3: "month"}


def sales_by_month_country(fact: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Units and revenue per (month, country, family), per (month, country) and per month."""
    rolled = (fact.rollup("month_id", "country_id", "family_id")
              .agg(F.sum("units").cast("bigint").alias("units"),
                   F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                   F.grouping_id().alias("__gid"))
              .where(F.col("__gid") < 7))
    level = F.when(F.col("__gid") == 0, "family").when(F.col("__gid") == 1, "country").otherwise("month")
    return (rolled.join(codes.countries(code_lists), "country_id", "left")
            .select("month_id", "country_id", "country_name", "family_id", level.alias("level"),
                    "units", "revenue"))


def _top_n(df: DataFrame, group: list[str], measure: str, tie: str, n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(tie).asc())
    return (df.where(F.col(measure).isNotNull())
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n))


def store_month_ranking(fact: DataFrame, top: int = 10) -> DataFrame:
    """Top stores by revenue in each (month, country); ties by store id."""
    per_store = fact.groupBy("month_id", "country_id", "store_id").agg(F.sum("revenue").alias("revenue"))
    return _top_n(per_store, ["month_id", "country_id"], "revenue", "store_id", top).select(
        "month_id", "country_id", "store_id", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "rank")


def top_models_by_units(fact: DataFrame, models: DataFrame, top: int = 20) -> DataFrame:
    """Best-selling models by units in each month, ties by model id, with trimmed names."""
    per_model = fact.groupBy("month_id", "model_id").agg(F.sum("units").alias("units"))
    ranked = _top_n(per_model, ["month_id"], "units", "model_id", top)
    names = models.select("model_id", F.trim("model_name").alias("model_name"))
    return ranked.join(names, "model_id", "left").select(
        "month_id", "model_id", "model_name", F.col("units").cast("bigint").alias("units"), "rank")


def prices_by_country(models: DataFrame) -> DataFrame:
    """(model_id, country_id, regular, promo, clearance) for the priced countries."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("country_id"),
                 *[F.col(price_column(t, c)).alias(t) for t in TARIFFS])
        for c in PRICED_COUNTRIES]))
    return models.select("model_id", cells.alias("__c")).select("model_id", "__c.*")


def price_list(models: DataFrame, code_lists: DataFrame) -> DataFrame:
    prices = prices_by_country(models)
    names = codes.countries(code_lists).select(F.col("country_id").alias("__code"), "country_name")
    discount = F.when(F.col("promo").isNotNull() & (F.col("regular") > 0),
                      F.lit(1.0) - F.col("promo").cast("double") / F.col("regular").cast("double"))
    return (prices.join(names, F.col("country_id").cast("string") == F.col("__code"), "left")
            .select("model_id", F.col("country_id").cast("int").alias("country_id"), "country_name",
                    "regular", "promo", "clearance", discount.alias("promo_discount")))


def sales_tariff_mix(sales: DataFrame, calendar: DataFrame, models: DataFrame,
                     code_lists: DataFrame, stores: DataFrame) -> DataFrame:
    """Counted sale rows in priced countries, classified by which tariff price
    their unit price equals (regular, promo, clearance in that order; else
    'other'; NULL price 'unknown'), summed per month, country and tariff."""
    grain = (sales.select("date_id", "store_id", "model_id", "units", "unit_price")
             .join(date_lookup(calendar), "date_id")
             .groupBy("month_id", "store_id", "model_id", "unit_price")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("units").alias("units")))
    geo = store_lookup(stores, code_lists).where(
        F.col("country_id").isin(*[str(c) for c in PRICED_COUNTRIES]))
    prices = prices_by_country(models).withColumn("country_id", F.col("country_id").cast("string"))
    priced = (grain.join(model_lookup(models, code_lists).select("model_id"), "model_id")
              .join(geo, "store_id")
              .join(prices, ["model_id", "country_id"], "left"))
    price = F.col("unit_price")
    tariff = (F.when(price.isNull(), "unknown").when(price == F.col("regular"), "regular")
              .when(price == F.col("promo"), "promo").when(price == F.col("clearance"), "clearance")
              .otherwise("other"))
    return (priced.groupBy("month_id", "country_id", tariff.alias("tariff"))
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("units").cast("bigint").alias("units")))


def returns_by_family(sales: DataFrame, calendar: DataFrame, models: DataFrame,
                      code_lists: DataFrame, stores: DataFrame) -> DataFrame:
    """Sold and returned units per (month, family) of counted rows; return rate."""
    grain = (sales.where(F.col("units").isNotNull()).select("date_id", "store_id", "model_id", "units")
             .join(date_lookup(calendar), "date_id")
             .groupBy("month_id", "store_id", "model_id")
             .agg(F.sum(F.when(F.col("units") > 0, F.col("units")).otherwise(0)).alias("sold"),
                  F.sum(F.when(F.col("units") < 0, -F.col("units")).otherwise(0)).alias("returned")))
    counted = (grain.join(model_lookup(models, code_lists), "model_id")
               .join(store_lookup(stores, code_lists).select("store_id"), "store_id"))
    out = counted.groupBy("month_id", "family_id").agg(
        F.sum("sold").cast("bigint").alias("sold"), F.sum("returned").cast("bigint").alias("returned"))
    return out.withColumn("return_rate", F.when(F.col("sold") != 0,
                                                F.col("returned").cast("double") / F.col("sold")))


def basket_size_by_shop_type(heads: DataFrame, lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Mean distinct lines and units per distinct ticket, by op month and shop kind."""
    per_ticket = (lines.distinct().groupBy(*TICKET_KEY)
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("units").alias("units")))
    tickets = heads.select(*TICKET_KEY).distinct().join(per_ticket, TICKET_KEY, "left")
    shops = codes.pos_shops(code_lists).select(shop_number_sliced("shop_code").alias("store_no"),
                                               F.col("shop_type").alias("store_type"))
    return (tickets.join(shops, "store_no", "left")
            .groupBy(year_month("op_date").alias("op_month"), "store_type")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.avg(F.coalesce("n_lines", F.lit(0))).alias("mean_lines"),
                 F.avg(F.coalesce("units", F.lit(0))).alias("mean_units")))


def catalog_coverage_by_shop(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of ticket lines (repeats count) whose item is catalogued, per shop and month."""
    keys = ["model_code", "size_code", "color_code"]
    cat = catalog.select(*keys).distinct().withColumn("__covered", F.lit(True))
    joined = lines.select("store_no", "op_date", *keys).join(cat, keys, "left")
    out = joined.groupBy("store_no", year_month("op_date").alias("op_month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("__covered").isNotNull()).alias("n_covered"),
        F.count_if(F.col("model_code") == PLACEHOLDER_MODEL).alias("n_placeholder"))
    return out.withColumn("coverage", F.col("n_covered") / F.col("n_lines"))


def zone_sales(fact: DataFrame, stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Fact measures credited to every distinct listed zone of the store."""
    per_store = fact.groupBy("month_id", "store_id").agg(F.sum("units").alias("units"),
                                                         F.sum("revenue").alias("revenue"))
    store_zones = zone_bridge(stores, code_lists).select("store_id", "zone_code", "zone_name").distinct()
    return (per_store.join(store_zones, "store_id")
            .groupBy("month_id", "zone_code", "zone_name")
            .agg(F.count(F.lit(1)).alias("n_stores"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def year_over_year_model_sales(fact: DataFrame, calendar: DataFrame, first_month: int = 200301,
                               last_month: int = 200412) -> DataFrame:
    """Monthly units per model beside the same month a year earlier."""
    per = fact.groupBy("month_id", "model_id").agg(F.sum("units").alias("units"))
    prior = per.select((F.col("month_id") + 100).alias("month_id"), "model_id",
                       F.col("units").alias("prior_units"))
    months = calendar.select("month_id").distinct().where(F.col("month_id").between(first_month, last_month))
    both = per.join(prior, ["month_id", "model_id"], "full_outer").join(months, "month_id")
    growth = F.when(F.col("prior_units") != 0, F.col("units") / F.col("prior_units") - 1)
    return both.select("month_id", "model_id", F.col("units").cast("bigint"),
                       F.col("prior_units").cast("bigint"), growth.cast("double").alias("growth"))


def sales_anomaly_days(sales: DataFrame, calendar: DataFrame, stores: DataFrame, factor: float = 3.0) -> DataFrame:
    """Store days whose revenue is over ``factor`` x or under 1/``factor`` of the
    store's median day revenue on the same weekday.

    Each median group is one store and weekday, so it holds at most one value
    per calendar week of the span, however many sale rows there are.
    """
    days = (sales.where(F.col("units").isNotNull() & F.col("unit_price").isNotNull())
            .groupBy("store_id", "date_id").agg(F.sum(line_revenue()).alias("revenue"))
            .join(calendar.select("date_id"), "date_id", "left_semi")
            .join(stores.select("store_id"), "store_id", "left_semi"))
    days = days.withColumn("__dow", F.dayofweek("date_id"))
    baseline = days.groupBy("store_id", "__dow").agg(F.median(F.col("revenue").cast("double")).alias("baseline"))
    r = F.col("revenue").cast("double")
    return (days.join(baseline, ["store_id", "__dow"])
            .where((F.col("baseline") > 0) & ((r > factor * F.col("baseline")) | (r < F.col("baseline") / factor)))
            .select("store_id", "date_id", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "baseline"))


# --- approximate and sampled reports -------------------------------------------

def approx_distinct_tickets(heads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (ticket_no, op_date) per shop and month."""
    return (heads.groupBy("store_no", year_month("op_date").alias("op_month"))
            .agg(F.approx_count_distinct(F.struct("ticket_no", "op_date"), rsd).alias("n_tickets")))


def approx_distinct_items_per_shop(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (model, size, colour) per shop and year."""
    # The hash behind the sketch skips NULL fields of a struct, so (a, NULL, c)
    # and (a, c, NULL) would collide; the keyed JSON text keeps them apart.
    item = F.to_json(F.struct("model_code", "size_code", "color_code"))
    return (lines.groupBy("store_no", F.year("op_date").alias("op_year"))
            .agg(F.approx_count_distinct(item, rsd).alias("n_items")))


def heavy_hitter_models(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Models with at least ``share`` of their month's units.

    At the fact's grain the per-(month, model) totals are a small exact
    aggregate, so the estimate is the exact count.
    """
    per = fact.groupBy("month_id", "model_id").agg(F.sum("units").alias("units"))
    totals = per.groupBy("month_id").agg(F.sum("units").alias("__total"))
    return (per.join(totals, "month_id")
            .where((F.col("__total") > 0) & (F.col("units") >= F.lit(share) * F.col("__total")))
            .select("month_id", "model_id", F.col("units").cast("bigint").alias("est_units")))


def stratified_sample(df: DataFrame, strata: list[Column | str], fraction: float, seed: int = 17) -> DataFrame:
    """Exactly ceil(fraction x n) rows of every stratum of n rows, uniformly without replacement.

    Each row draws a uniform key; a stratum keeps its k smallest keys. Rows
    are first thinned to those under a per-stratum bound set a few standard
    deviations above k/n, so the ranking window sees about ``fraction`` of a
    stratum, not all of it. A stratum that falls short of k under the bound
    (vanishingly rare) is ranked in full, so the count is always exact.
    """
    skeys = [f"__s{i}" for i in range(len(strata))]
    keyed = df.withColumns({k: (F.col(s) if isinstance(s, str) else s) for k, s in zip(skeys, strata)})
    keyed = keyed.withColumn("__u", F.rand(seed))
    sizes = (keyed.groupBy(*skeys).agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("__k", F.ceil(F.col("__n") * F.lit(fraction)).cast("long"))
             .withColumn("__bound", F.least(F.lit(1.0), (F.col("__k") + F.lit(6.0) * F.sqrt("__k") + 10)
                                                 / F.col("__n"))))
    with_size = keyed.join(sizes, skeys)
    thin = with_size.where(F.col("__u") <= F.col("__bound"))
    have = thin.groupBy(*skeys).agg(F.count(F.lit(1)).alias("__have"))
    short = (sizes.join(have, skeys, "left")
             .where(F.coalesce("__have", F.lit(0)) < F.col("__k")).select(*skeys))
    by_u = Window.partitionBy(*skeys).orderBy("__u")
    picked = (thin.join(short, skeys, "left_anti")
              .withColumn("__r", F.row_number().over(by_u)).where(F.col("__r") <= F.col("__k")))
    redo = (with_size.join(short, skeys)
            .withColumn("__r", F.row_number().over(by_u)).where(F.col("__r") <= F.col("__k")))
    return picked.select(*df.columns, *skeys).unionByName(redo.select(*df.columns, *skeys))


def sample_sale_rows(sales: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    out = stratified_sample(sales, ["store_id", year_month("date_id")], fraction, seed)
    return out.select(*sales.columns, F.col("__s1").alias("sample_month"))


def min_support_for(n_baskets: Column | int, floor: int = 5, share: float = 0.0002):
    if isinstance(n_baskets, int):
        return max(floor, math.ceil(share * n_baskets))
    return F.greatest(F.lit(floor), F.ceil(n_baskets * F.lit(share)))


def model_lifecycle(sales: DataFrame, calendar: DataFrame, models: DataFrame, code_lists: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """When each model sold: first and last day, the days by whose end half and nine tenths were sold, peak month.

    Counts sold units of the rows that the sales fact counts, without returns. They are added up by day
    first, so the running totals of a model have no more rows than it has days, however much it sold.
    Both the sales and the days are dealt to as many tasks as the sales need.
    """
    n_tasks = tasks_for(sales)
    sold_rows = (sales.where("units > 0").join(date_lookup(calendar), "date_id")
                 .join(F.broadcast(store_lookup(stores, code_lists).select("store_id")), "store_id", "left_semi"))
    days = (sold_rows.select("model_id", "date_id", "month_id", "units").repartition(n_tasks, "model_id", "date_id")
            .groupBy("model_id", "date_id", "month_id").agg(F.sum("units").alias("units"))
            .repartition(n_tasks, "model_id"))
    model = Window.partitionBy("model_id")
    sold = F.sum("units").over(model.orderBy("date_id"))
    running = (days.withColumn("sold", sold).withColumn("total", F.sum("units").over(model))
               .withColumn("in_month", F.sum("units").over(Window.partitionBy("model_id", "month_id"))))
    lives = running.groupBy("model_id").agg(
        F.max("total").alias("units_sold"), F.min("date_id").alias("first_sold"),
        F.min(F.when(F.col("sold") * 2 >= F.col("total"), F.col("date_id"))).alias("half_sold_on"),
        F.min(F.when(F.col("sold") * 10 >= F.col("total") * 9, F.col("date_id"))).alias("most_sold_on"),
        F.max("date_id").alias("last_sold"),
        F.min(F.struct((-F.col("in_month")).alias("n"), "month_id"))["month_id"].alias("peak_month"))
    counted = lives.join(model_lookup(models, code_lists), "model_id", "left_semi")
    return models.select("model_id").join(counted, "model_id", "left").select(
        "model_id", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"), "first_sold", "half_sold_on",
        "most_sold_on", "last_sold", F.col("peak_month").cast("int").alias("peak_month"))


#: Part of a country's revenue, in percent, below which a model still is in class A or B.
ABC_LIMITS = {"A": 80, "B": 95}


def abc_classes(fact: DataFrame) -> DataFrame:
    """Models of each country ranked by revenue and classed by what the better ones bring in together.

    A model is in the first class whose limit the models before it stay under, so the one that crosses a limit
    belongs to the better class. Models without positive revenue are in class C. The fact is summed
    to one row per country and model first; only those rows are ranked.
    """
    sums = fact.groupBy("country_id", "model_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    country = Window.partitionBy("country_id")
    ranked = country.orderBy(F.col("revenue").desc_nulls_last(), "model_id")
    earns = F.col("revenue") > 0
    rows = (sums.withColumn("sales_rank", F.row_number().over(ranked).cast("bigint"))
            .withColumn("running", F.sum("revenue").over(ranked.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("total", F.sum(F.when(earns, F.col("revenue"))).over(country)))
    under = {name: earns & ((F.col("running") - F.col("revenue")) * 100 < F.col("total") * limit) for name, limit in ABC_LIMITS.items()}
    return rows.select(
        "country_id", "model_id", "revenue", "sales_rank",
        F.when(under["A"], "A").when(under["B"], "B").otherwise("C").alias("class"),
        F.when(earns, F.col("running").cast("double") / F.col("total").cast("double")).alias("cumulative_share"))

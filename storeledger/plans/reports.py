"""Basket mining, forecasting, scoring and grouping jobs.

All of them run on Spark: item sets are counted size by size where the baskets
are, the forecast and the return model are built from grouped aggregates and
MLlib, store segments from MLlib k-means.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import analytics, facts, quality
from storeledger.operators.dealing import tasks_for
from storeledger.sources.tables import Sources

# --- frequent item sets --------------------------------------------------------


def basket_items(lines: DataFrame, n_tasks: int) -> DataFrame:
    """(ticket key, item): the distinct model codes of each ticket, NULL for the placeholder, dealt out by ticket."""
    item = F.when(F.col("model_code") != quality.PLACEHOLDER_MODEL, F.col("model_code"))
    return (lines.select(*quality.TICKET_KEY, item.alias("item"))
            .repartition(n_tasks, *quality.TICKET_KEY).distinct())


def mine_item_sets(lines: DataFrame, max_size: int = 3, floor: int = 5, share: float = 0.0002
                   ) -> tuple[DataFrame, int]:
    """Item sets of up to ``max_size`` models in at least max(floor, ceil(share x baskets)) baskets.

    Every distinct ticket key of the lines is a basket, also one whose only
    lines are placeholders. Returns the sets (items sorted, size, support) and
    the number of baskets.

    Sets are counted size by size. A basket's items extend a set only if each is frequent together with
    every item of it. Frequent items and pairs are few however many baskets there are, since each takes
    its share of them, so every task gets them all and the baskets stay where they are.
    """
    n_tasks = tasks_for(lines)
    bought = basket_items(lines, n_tasks)
    n_baskets = bought.select(*quality.TICKET_KEY).distinct().count()
    min_support = analytics.min_support_for(n_baskets, floor, share)

    def frequent(found: DataFrame) -> DataFrame:
        return found.groupBy("items").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support)

    def dealt(found: DataFrame) -> DataFrame:
        """Far more sets differ than items do, so counting them takes as many tasks as the lines need."""
        return found.select("items").repartition(n_tasks, "items")

    def extended(found: DataFrame) -> DataFrame:
        """Each set with each of the later items that may follow, and the items after that one."""
        at = found.select("items", "later", F.posexplode("later").alias("at", "item"))
        return at.select(F.concat("items", F.array("item")).alias("items"), "item",
                         F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))

    def together(found: DataFrame, followers: DataFrame) -> DataFrame:
        """Only those later items that form a frequent pair with the last one of the set."""
        return found.join(followers, "item").select("items", F.array_sort(F.array_intersect("later", "followers")).alias("later"))

    levels = [frequent(bought.where("item is not null").select(F.array("item").alias("items")))]
    known = F.broadcast(levels[0].select(F.col("items")[0].alias("item")))
    baskets = bought.join(known, "item").groupBy(*quality.TICKET_KEY).agg(F.array_sort(F.collect_list("item")).alias("later"))
    found = extended(baskets.select(F.array().cast("array<string>").alias("items"), "later"))
    if max_size > 1:
        levels.append(frequent(dealt(extended(found))))
        followers = F.broadcast(levels[1].groupBy(F.col("items")[0].alias("item")).agg(
            F.collect_list(F.col("items")[1]).alias("followers")))
    for size in range(3, max_size + 1):
        found = extended(together(found, followers))
        levels.append(frequent(dealt(extended(together(found, followers)))))
    sets = reduce(DataFrame.unionByName, levels)
    return sets.select("items", F.size("items").alias("size"), "support"), n_baskets


def frequent_item_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All sets of one to three models bought together in enough tickets."""
    sets, _ = mine_item_sets(Sources(spark, sf_dir).pos_ticket_lines)
    return sets


def frequent_item_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of models bought together in enough tickets, with support and lift."""
    sets, n_baskets = mine_item_sets(Sources(spark, sf_dir).pos_ticket_lines, max_size=2)
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("item"), F.col("support").alias("n"))
    pairs = sets.where(F.col("size") == 2).select(F.col("items")[0].alias("item_a"),
                                                  F.col("items")[1].alias("item_b"), "support")
    a = singles.select(F.col("item").alias("item_a"), F.col("n").alias("count_a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("n").alias("count_b"))
    lift = F.col("support") * F.lit(float(n_baskets)) / (F.col("count_a") * F.col("count_b"))
    return pairs.join(a, "item_a").join(b, "item_b").select("item_a", "item_b", "support",
                                                             lift.cast("double").alias("lift"))


_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT store_no, ticket_no, op_date, model_code AS item FROM pos_ticket_lines
           WHERE model_code <> '03000000'),
nb AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT store_no, ticket_no, op_date FROM pos_ticket_lines)),
ms AS (SELECT greatest(5, ceil(0.0002 * n)) AS s FROM nb),
c1 AS (SELECT item, COUNT(*) AS support FROM b GROUP BY item HAVING COUNT(*) >= (SELECT s FROM ms)),
bf AS (SELECT b.* FROM b JOIN c1 USING (item)),
c2 AS (SELECT x.item AS a, y.item AS b, COUNT(*) AS support FROM bf x JOIN bf y
         ON x.store_no = y.store_no AND x.ticket_no = y.ticket_no AND x.op_date = y.op_date AND x.item < y.item
       GROUP BY ALL HAVING COUNT(*) >= (SELECT s FROM ms))
"""

FREQUENT_ITEM_PAIRS_SQL = _BASKETS_SQL + """
SELECT c2.a AS item_a, c2.b AS item_b, c2.support,
       c2.support * (SELECT CAST(n AS DOUBLE) FROM nb) / (x.support * y.support) AS lift
FROM c2 JOIN c1 x ON x.item = c2.a JOIN c1 y ON y.item = c2.b
"""

FREQUENT_ITEM_SETS_SQL = _BASKETS_SQL + """
, c3 AS (SELECT x.item AS a, y.item AS b, z.item AS c, COUNT(*) AS support FROM bf x
           JOIN bf y ON x.store_no = y.store_no AND x.ticket_no = y.ticket_no AND x.op_date = y.op_date
                    AND x.item < y.item
           JOIN bf z ON x.store_no = z.store_no AND x.ticket_no = z.ticket_no AND x.op_date = z.op_date
                    AND y.item < z.item
         GROUP BY ALL HAVING COUNT(*) >= (SELECT s FROM ms))
SELECT [item] AS items, 1 AS size, support FROM c1
UNION ALL SELECT [a, b], 2, support FROM c2
UNION ALL SELECT [a, b, c], 3, support FROM c3
"""


# --- demand forecast -------------------------------------------------------------

def _shift(month_id, years: int = 1):
    return month_id - 100 * years


def _months_after(cutoff: int, n: int) -> list[int]:
    y, m = divmod(cutoff, 100)
    out = []
    for _ in range(n):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(y * 100 + m)
    return out


def _candidate_forecasts(history: DataFrame, cutoff: int, horizon: list[int]) -> DataFrame:
    """Three forecasts per (family, country, month) of ``horizon`` from months <= cutoff.

    * ``naive``: the same month a year earlier;
    * ``trend``: that, times the pair's growth over its last six months
      against the same six months a year before (smoothed, clipped to 0.5-2);
    * ``level``: the pair's mean over its last six months times the
      month's seasonal weight a year earlier.
    """
    past = history.where(F.col("month_id") <= cutoff)
    pairs = past.select("family_id", "country_id").distinct()
    grid = pairs.withColumn("month_id", F.explode(F.array(*[F.lit(m) for m in horizon])))
    recent = _months_after(_shift(cutoff, 0) - 100, 12)[6:]  # the six months ending at cutoff
    recent_sum = F.sum(F.when(F.col("month_id").isin(*recent), F.col("units")).otherwise(0))
    prior_sum = F.sum(F.when(F.col("month_id").isin(*[_shift(m) for m in recent]), F.col("units")).otherwise(0))
    stats = past.groupBy("family_id", "country_id").agg(recent_sum.alias("recent"), prior_sum.alias("prior"))
    last_year = past.select("family_id", "country_id", (F.col("month_id") + 100).alias("month_id"),
                            F.col("units").alias("ly"))
    prior_total = past.where(F.col("month_id").isin(*[_shift(m) for m in recent])).groupBy(
        "family_id", "country_id").agg(F.sum("units").alias("ly_six"))
    g = (grid.join(stats, ["family_id", "country_id"], "left")
         .join(last_year, ["family_id", "country_id", "month_id"], "left")
         .join(prior_total, ["family_id", "country_id"], "left")
         .fillna(0, ["recent", "prior", "ly", "ly_six"]))
    ratio = F.least(F.lit(2.0), F.greatest(F.lit(0.5), (F.col("recent") + 10.0) / (F.col("prior") + 10.0)))
    season = F.when(F.col("ly_six") > 0, F.col("ly") / (F.col("ly_six") / 6.0)).otherwise(F.lit(1.0))
    return g.select("family_id", "country_id", "month_id",
                    F.greatest(F.col("ly").cast("double"), F.lit(0.0)).alias("naive"),
                    F.greatest(F.col("ly") * ratio, F.lit(0.0)).alias("trend"),
                    F.greatest(F.col("recent") / 6.0 * season, F.lit(0.0)).alias("level"))


def forecast_units(history: DataFrame, train_end: int, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months after ``train_end`` for every pair seen in training.

    The method is chosen by a backtest inside the training data: each
    candidate forecasts the last ``horizon`` training months from the months
    before them, and the one with the smallest total absolute error is used.
    """
    back_cutoff = _months_after(train_end - 100, 12)[11 - horizon]
    back_months = _months_after(back_cutoff, horizon)
    truth = history.where(F.col("month_id").isin(*back_months)).select(
        "family_id", "country_id", "month_id", F.col("units").alias("actual"))
    back = _candidate_forecasts(history, back_cutoff, back_months).join(
        truth, ["family_id", "country_id", "month_id"], "left").fillna(0, ["actual"])
    errors = back.agg(*[F.sum(F.abs(F.col(c) - F.col("actual"))).alias(c)
                        for c in ("naive", "trend", "level")]).first().asDict()
    best = min(errors, key=lambda c: (errors[c], c != "naive"))
    out = _candidate_forecasts(history, train_end, _months_after(train_end, horizon))
    return out.select("family_id", "country_id", "month_id", F.col(best).cast("double").alias("units_forecast"))


def monthly_demand_forecast(spark: SparkSession, sf_dir: str, train_end: int = 200406) -> DataFrame:
    """Monthly units per family and country for the six months after ``train_end``."""
    src = Sources(spark, sf_dir)
    fact = facts.sales_fact(src.sale_rows, src.calendar_days, src.model_master, src.code_lists,
                            src.store_master)
    history = (fact.groupBy("family_id", "country_id", "month_id")
               .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    return forecast_units(history, train_end)


# --- return propensity -----------------------------------------------------------

def price_kind(models_prices: list[str]) -> F.Column:
    """Which tariff the unit price equals among the model's tariff prices of any
    priced country: 'regular', 'promo', 'clearance', else 'other' ('none' if NULL)."""
    price = F.col("unit_price")
    kind = F.when(price.isNull(), "none")
    for tariff in facts.TARIFFS:
        cols = [c for c in models_prices if c.startswith(f"price_{tariff}_")]
        kind = kind.when(F.coalesce(price.isin(*[F.col(c) for c in cols]), F.lit(False)), tariff)
    return kind.otherwise("other")


PRICE_BAND_WIDTH = 50


def return_features(rows: DataFrame, price_columns: list[str]) -> DataFrame:
    price = F.col("unit_price").cast("double")
    regular = F.col("price_regular_country1").cast("double")
    kind = price_kind(price_columns)
    return rows.select(
        "*",
        kind.alias("price_kind"),
        F.coalesce(F.floor(price / PRICE_BAND_WIDTH), F.lit(-1)).cast("int").alias("price_band"),
        F.log1p(F.coalesce(price, F.lit(0.0))).alias("f_log_price"),
        (kind == "regular").cast("double").alias("f_regular"),
        (kind == "promo").cast("double").alias("f_promo"),
        (kind == "clearance").cast("double").alias("f_clearance"),
        F.coalesce(price / regular, F.lit(1.0)).alias("f_price_ratio"))


def _encode_on(train: DataFrame, keys: list[str], name: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Smoothed training return rate per ``keys`` (target encoding)."""
    return train.groupBy(*keys).agg(
        ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(name))


def _dealt_for_training(rows: DataFrame, columns: list[str], n_tasks: int) -> DataFrame:
    """The ``columns`` of the rows, kept for the many passes of a fit, a bounded number of rows for each task."""
    return rows.repartition(n_tasks, "date_id", "store_id", "model_id").select(*columns).persist()


def return_propensity(sales: DataFrame, calendar: DataFrame, models: DataFrame, code_lists: DataFrame,
                      stores: DataFrame, split: dt.date, end: dt.date, with_label: bool = False) -> DataFrame:
    """Probability that a counted sale row is a return, from a logistic model
    trained on rows dated before ``split`` and applied to rows up to ``end``.

    Features (no units): the tariff the unit price matches among the model's
    prices, price level and ratio to the regular price, and the smoothed
    training return rate of (tariff, price band).
    """
    price_columns = [facts.price_column(t, c) for t in facts.TARIFFS for c in facts.PRICED_COUNTRIES]
    priced = facts.model_lookup(models, code_lists).join(models.select("model_id", *price_columns), "model_id")
    rows = (sales.where(F.col("units").isNotNull())
            .join(facts.date_lookup(calendar), "date_id")
            .join(priced, "model_id")
            .join(facts.store_lookup(stores, code_lists).select("store_id"), "store_id")
            .withColumn("label", (F.col("units") < 0).cast("double")))
    rows = return_features(rows, price_columns).drop(*price_columns)
    train = rows.where(F.col("date_id") < F.lit(split))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    # Rates of small groups (a model, a store) fitted on the training rows leak
    # their labels into the model fitted on the same rows; the (tariff, band)
    # groups are few and large, so their rate is a stable feature.
    keys = ["price_kind", "price_band"]
    # Being few, they go to every task. Dealt by group, most rows would meet in a few tasks.
    rates = F.broadcast(_encode_on(train, keys, "kind_band_rate", prior))
    rows = rows.join(rates, keys, "left").fillna(prior, ["kind_band_rate"])
    names = ["kind_band_rate", "f_log_price", "f_regular", "f_promo", "f_clearance", "f_price_ratio"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001)])
    known = _dealt_for_training(rows.where(F.col("date_id") < F.lit(split)), [*names, "label"], tasks_for(sales))
    fitted = pipeline.fit(known)
    known.unpersist()
    # The model is a weighted sum, so scoring needs its numbers only, not the fitted objects.
    scaler, logistic = fitted.stages[1], fitted.stages[2]
    weighted = [F.col(name) * (w / s if s else 0.0)
                for name, w, s in zip(names, logistic.coefficients.tolist(), scaler.std.tolist(), strict=True)]
    p_return = 1 / (1 + F.exp(-sum(weighted, F.lit(float(logistic.intercept)))))
    scored = rows.where((F.col("date_id") >= F.lit(split)) & (F.col("date_id") <= F.lit(end)))
    out = ["date_id", "store_id", "model_id", "unit_price", p_return.alias("p_return")]
    return scored.select(*out, "label") if with_label else scored.select(*out)


def return_propensity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return probability of each sale row of Oct-Dec 2004, trained on earlier rows."""
    src = Sources(spark, sf_dir)
    return return_propensity(src.sale_rows, src.calendar_days, src.model_master, src.code_lists,
                             src.store_master, dt.date(2004, 10, 1), dt.date(2004, 12, 31))


# --- store segments ----------------------------------------------------------------

def store_mix(fact: DataFrame) -> DataFrame:
    """Per store: share of units per family and per calendar month (of the year).

    The fact is added up once, to a few rows for each store that are kept for both shares.
    """
    month = (F.col("month_id") % 100).cast("int").alias("m")
    sums = fact.groupBy("store_id", "family_id", month).agg(F.sum(F.coalesce("units", F.lit(0))).alias("units")).persist()
    fam = sums.groupBy("store_id").pivot("family_id").agg(F.sum("units"))
    by_month = sums.groupBy("store_id").pivot("m", list(range(1, 13))).agg(F.sum("units"))
    mix = fam.join(by_month, "store_id").fillna(0)
    fam_cols = [c for c in fam.columns if c != "store_id"]
    month_cols = [c for c in by_month.columns if c != "store_id"]
    total = sum((F.abs(F.col(f"`{c}`")) for c in fam_cols), F.lit(0.0))
    shares = [(F.col(f"`{c}`") / F.greatest(total, F.lit(1.0))).alias(f"fam_{c}") for c in fam_cols]
    shares += [(F.col(f"`{c}`") / F.greatest(total, F.lit(1.0))).alias(f"month_{c}") for c in month_cols]
    return mix.select("store_id", *shares)


def segment_stores(fact: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means segments (``k`` of at least 2; fewer stores make fewer) by family and month sales mix."""
    mix = store_mix(fact)
    features = [c for c in mix.columns if c != "store_id"]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(mix)
    first = assembled.select("features").take(2)
    if len(first) > 1:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(assembled)
        centers, out = model.clusterCenters(), model.transform(assembled)
    else:  # no clustering of fewer than two stores: one that is alone is its own centre
        centers, out = [r["features"] for r in first], assembled.withColumn("segment", F.lit(0))
    spark = fact.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                      "segment int, centre array<double>")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    top_family = F.array_max(F.array(*[F.struct(F.col(f"`{c}`").alias("share"), F.lit(c[4:]).alias("family"))
                                       for c in features if c.startswith("fam_")]))
    return (out.join(F.broadcast(centre_df), "segment")
            .select("store_id", F.col("segment").cast("int"), dist.alias("distance"),
                    top_family["family"].alias("main_family")))


def store_segments(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Store segments for assortment planning, from each store's family and month mix."""
    src = Sources(spark, sf_dir)
    fact = facts.sales_fact(src.sale_rows, src.calendar_days, src.model_master, src.code_lists,
                            src.store_master)
    return segment_stores(fact, k)


# --- error kinds -------------------------------------------------------------------

def error_template(text: F.Column) -> F.Column:
    """The recurring part of an error text: the message before any trace
    (' | ...' or a new line), without its numeric code, with object names
    (dw_...), quoted values and numbers replaced by placeholders."""
    t = F.lower(F.split(F.split(text, "\n", 2)[0], r"\s*\|\s*", 2)[0])
    t = F.regexp_replace(t, r"^err-[0-9]+:\s*", "")
    t = F.regexp_replace(t, r"\bdw_[a-z_]+", "<object>")
    t = F.regexp_replace(t, r"'[^']*'|\"[^\"]*\"", "<value>")
    t = F.regexp_replace(t, r"[0-9]+", "<n>")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.trim(t)


def error_kinds(run_errors: DataFrame) -> DataFrame:
    """Error kinds across runs: one row per template with counts and an example."""
    kinds = run_errors.select("log_id", "error_text", error_template(F.col("error_text")).alias("template"))
    return (kinds.groupBy("template").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count_distinct("log_id").alias("n_runs"),
        F.min("error_text").alias("example"))
        .withColumn("kind_id", F.xxhash64("template"))
        .select("kind_id", "template", "n_errors", "n_runs", "example"))


def error_text_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recurring error kinds of the run error table."""
    return error_kinds(Sources(spark, sf_dir).run_errors)


"""Sales jobs: the monthly fact, its refresh, and the reports built on it.

Each job takes the Spark session and the folder of raw tables, reads the
tables it needs with their declared schemas, and returns its result as a
DataFrame. The constants ending in ``_SQL`` state the same results in plain
SQL over the raw tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import analytics, facts, quality
from storeledger.plans.dimensions import SOURCES
from storeledger.plans.loads import LoadContext, write_sales_fact
from storeledger.sources.parts import PartedTable
from storeledger.sources.tables import Sources


def fact_inputs(src: Sources) -> tuple[DataFrame, ...]:
    return src.sale_rows, src.calendar_days, src.model_master, src.code_lists, src.store_master


def sales_fact_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.sales_fact(*fact_inputs(Sources(spark, sf_dir)))


_LOOKUPS_SQL = """
WITH fam AS (SELECT code FROM code_lists WHERE list_name = 'family'),
fab AS (SELECT code FROM code_lists WHERE list_name = 'fabric'),
cty AS (SELECT code, label FROM code_lists WHERE list_name = 'country'),
prv AS (SELECT code, parent_code FROM code_lists WHERE list_name = 'province'),
counted AS (
  SELECT r.*, c.month_id, p.parent_code AS country_id, p.code AS province_id, m.family_id,
         COALESCE(fab.code, '0') AS fact_fabric
  FROM sale_rows r
  JOIN calendar_days c ON c.date_id = r.date_id
  JOIN model_master m ON m.model_id = r.model_id
  JOIN fam ON fam.code = m.family_id
  LEFT JOIN fab ON fab.code = m.fabric_id
  JOIN store_master s ON s.store_id = r.store_id
  JOIN prv p ON p.code = s.province_code
  JOIN cty ON cty.code = p.parent_code),
fact AS (
  SELECT month_id, country_id, province_id, store_id, family_id, fact_fabric AS fabric_id, model_id,
         CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(units * unit_price) AS DECIMAL(28,2)) AS revenue
  FROM counted GROUP BY ALL)
"""

LOAD_SALES_FACT_SQL = _LOOKUPS_SQL + "SELECT * FROM fact"


def load_sales_fact(spark: SparkSession, sf_dir: str, fact_path: str | None = None,
                    replace_months: bool = False, ctx: LoadContext | None = None) -> DataFrame:
    """Compute the monthly sales fact, write it partitioned by month and log the step.

    With no ``fact_path`` the fact goes to a new location in the warehouse.
    The rows are appended; with ``replace_months`` they replace the months they
    belong to, so that a rerun leaves none doubled.
    """
    ctx = ctx or LoadContext.for_session(spark)
    src = Sources(spark, sf_dir)
    counters = Observation("sales_outcomes")
    # Rows are classified and counted on their way into the fact, so the log costs no further scan.
    keys = facts.counted_sale_keys(*fact_inputs(src), by=()).observe(counters, *facts.outcome_counters())
    path = fact_path or ctx.warehouse.new_location("fact_sales")
    step = ctx.logger.start("load_sales_fact", f"replace_months={replace_months}")
    written = Observation("fact_written")
    write_sales_fact(facts.counted_fact(keys).observe(written, F.count(F.lit(1)).alias("n")), path, replace_months)
    counts = counters.get
    ctx.logger.end(step, "Fin", **counts, params=f"read={counts['n_ok'] + counts['n_failed']};written={written.get['n']}")
    if fact_path is None:
        ctx.warehouse.publish({"fact_sales": path})
    return spark.read.parquet(path).select(*facts.FACT_KEYS, "units", "revenue")


DEFAULT_WATERMARK = dt.datetime(2004, 7, 1)


FACT_BY_MONTH = "fact_sales_by_month"
_EPOCH = dt.datetime(1970, 1, 1)
_MICROSECOND = dt.timedelta(microseconds=1)


def _timestamp(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def arrivals_after(src: Sources, watermark: dt.datetime) -> tuple[list[int], dt.datetime | None]:
    """The months (by the calendar) of sale rows loaded after ``watermark``, and the latest load among those rows."""
    arrived = (src.sale_rows.where(F.col("loaded_at") > _timestamp(watermark)).groupBy("date_id")
               .agg(F.max("loaded_at").alias("latest")).join(facts.date_lookup(src.calendar_days), "date_id", "left")
               .groupBy("month_id").agg(F.max("latest").alias("latest")).collect())
    return [r["month_id"] for r in arrived if r["month_id"] is not None], max((r["latest"] for r in arrived), default=None)


def recorded_watermark(fact: PartedTable) -> dt.datetime | None:
    """Up to when sale rows are in the stored fact; None before its first refresh."""
    change = fact.last_change()
    return None if change < 0 else _EPOCH + change * _MICROSECOND


def refresh_sales_fact(ctx: LoadContext, src: Sources, watermark: dt.datetime | None = None,
                       name: str = FACT_BY_MONTH) -> DataFrame:
    """Rebuild the months of the stored fact ``name`` that rows loaded after the watermark touch; return those months.

    With no ``watermark`` the fact's own recorded one is used (``DEFAULT_WATERMARK`` before its first refresh). The
    months and the new watermark, the latest load that was read, are published together, so a refresh that
    stops part-way has changed nothing. Rows that arrive meanwhile wait for the next refresh.
    """
    fact = PartedTable(ctx.warehouse, name, "month_id")
    watermark = watermark or recorded_watermark(fact) or DEFAULT_WATERMARK
    step = ctx.logger.start("refresh_sales_fact", f"fact={name};watermark={watermark.isoformat()}")
    months, latest = arrivals_after(src, watermark)
    sales, calendar, *lookups = fact_inputs(src)
    # All rows of a touched month count, whenever they were loaded. The calendar keeps the touched months only.
    read = sales.where(F.col("loaded_at") <= _timestamp(latest or watermark))
    rebuilt = facts.sales_fact(read, calendar.where(F.col("month_id").isin(months)), *lookups)
    if latest is not None:
        rebuilt = fact.replace(rebuilt, months, (latest - _EPOCH) // _MICROSECOND)
    ctx.logger.end(step, "Fin", n_ok=rebuilt.count(), params=f"months={len(months)}")
    return rebuilt


INCREMENTAL_SALES_FACT_SQL = _LOOKUPS_SQL + """
, touched AS (SELECT DISTINCT c.month_id FROM sale_rows r JOIN calendar_days c ON c.date_id = r.date_id
              WHERE r.loaded_at > TIMESTAMP '2004-07-01 00:00:00')
SELECT * FROM fact WHERE month_id IN (SELECT month_id FROM touched)"""


def sale_key_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.counted_sale_keys(*fact_inputs(Sources(spark, sf_dir)))


def dropped_sales_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale rows the fact drops, by first failing lookup and month of the sale date."""
    return facts.dropped_sales(sale_key_checks(spark, sf_dir))


DROPPED_SALES_REPORT_SQL = """
WITH fam AS (SELECT code FROM code_lists WHERE list_name = 'family'),
cty AS (SELECT code FROM code_lists WHERE list_name = 'country'),
prv AS (SELECT code, parent_code FROM code_lists WHERE list_name = 'province'),
checked AS (
  SELECT r.date_id, r.units,
    CASE WHEN c.date_id IS NULL THEN 'unknown_date'
         WHEN m.model_id IS NULL THEN 'unknown_model'
         WHEN fam.code IS NULL THEN 'unknown_family'
         WHEN s.store_id IS NULL THEN 'unknown_store'
         WHEN p.code IS NULL THEN 'unknown_province'
         WHEN cty.code IS NULL THEN 'unknown_country' END AS reason
  FROM sale_rows r
  LEFT JOIN calendar_days c ON c.date_id = r.date_id
  LEFT JOIN model_master m ON m.model_id = r.model_id
  LEFT JOIN fam ON fam.code = m.family_id
  LEFT JOIN store_master s ON s.store_id = r.store_id
  LEFT JOIN prv p ON p.code = s.province_code
  LEFT JOIN cty ON cty.code = p.parent_code)
SELECT reason, CAST(year(date_id) * 100 + month(date_id) AS INTEGER) AS sale_month,
       COUNT(*) AS n_rows, CAST(SUM(units) AS BIGINT) AS units
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""


def sales_load_outcome_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows loaded, rejected, and loaded with a warning by one sales load."""
    return facts.load_outcome_counts(sale_key_checks(spark, sf_dir))


SALES_LOAD_OUTCOME_COUNTS_SQL = """
WITH fam AS (SELECT code FROM code_lists WHERE list_name = 'family'),
fab AS (SELECT code FROM code_lists WHERE list_name = 'fabric'),
cty AS (SELECT code FROM code_lists WHERE list_name = 'country'),
prv AS (SELECT code, parent_code FROM code_lists WHERE list_name = 'province'),
checked AS (
  SELECT r.*, (c.date_id IS NOT NULL AND m.model_id IS NOT NULL AND fam.code IS NOT NULL
               AND s.store_id IS NOT NULL AND p.code IS NOT NULL AND cty.code IS NOT NULL) AS ok,
         fab.code AS fab_code
  FROM sale_rows r
  LEFT JOIN calendar_days c ON c.date_id = r.date_id
  LEFT JOIN model_master m ON m.model_id = r.model_id
  LEFT JOIN fam ON fam.code = m.family_id
  LEFT JOIN fab ON fab.code = m.fabric_id
  LEFT JOIN store_master s ON s.store_id = r.store_id
  LEFT JOIN prv p ON p.code = s.province_code
  LEFT JOIN cty ON cty.code = p.parent_code)
SELECT CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS n_ok,
       CAST(COUNT(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_failed,
       CAST(COUNT(*) FILTER (WHERE ok AND (unit_price IS NULL OR units IS NULL OR fab_code IS NULL)) AS BIGINT)
         AS n_warnings
FROM checked
"""


def sales_by_month_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly units and revenue by country and family with country and month totals."""
    src = Sources(spark, sf_dir)
    return analytics.sales_by_month_country(facts.sales_fact(*fact_inputs(src)), src.code_lists)


SALES_BY_MONTH_COUNTRY_SQL = _LOOKUPS_SQL + """
, rolled AS (
  SELECT month_id, country_id, family_id,
         CASE WHEN GROUPING(country_id) = 1 THEN 'month' WHEN GROUPING(family_id) = 1 THEN 'country'
              ELSE 'family' END AS level,
         CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
  FROM fact
  GROUP BY GROUPING SETS ((month_id, country_id, family_id), (month_id, country_id), (month_id)))
SELECT r.month_id, r.country_id, cty.label AS country_name, r.family_id, r.level, r.units, r.revenue
FROM rolled r LEFT JOIN cty ON cty.code = r.country_id
"""


def store_month_ranking(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """Top stores by revenue per country and month."""
    return analytics.store_month_ranking(sales_fact_of(spark, sf_dir), top)


STORE_MONTH_RANKING_SQL = _LOOKUPS_SQL + """
, per AS (SELECT month_id, country_id, store_id, SUM(revenue) AS revenue FROM fact GROUP BY ALL)
SELECT month_id, country_id, store_id, CAST(revenue AS DECIMAL(28,2)) AS revenue, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_id, country_id ORDER BY revenue DESC, store_id)
                 AS INTEGER) AS rank
  FROM per WHERE revenue IS NOT NULL) WHERE rank <= 10
"""


def top_models_by_units(spark: SparkSession, sf_dir: str, top: int = 20) -> DataFrame:
    """Best-selling models by units per month, with names."""
    src = Sources(spark, sf_dir)
    return analytics.top_models_by_units(facts.sales_fact(*fact_inputs(src)), src.model_master, top)


TOP_MODELS_BY_UNITS_SQL = _LOOKUPS_SQL + """
, per AS (SELECT month_id, model_id, SUM(units) AS units FROM fact GROUP BY ALL)
SELECT r.month_id, r.model_id, trim(m.model_name) AS model_name, CAST(r.units AS BIGINT) AS units, r.rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_id ORDER BY units DESC, model_id) AS INTEGER) AS rank
  FROM per WHERE units IS NOT NULL) r LEFT JOIN model_master m ON m.model_id = r.model_id WHERE r.rank <= 20
"""


def unpivot_model_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twelve wide tariff prices of each model as (model, country, tariff, price) rows."""
    return facts.unpivot_prices(Sources(spark, sf_dir).model_master)


UNPIVOT_MODEL_PRICES_SQL = "\nUNION ALL\n".join(
    f"SELECT model_id, {c} AS country_id, {t} AS tariff_id, {facts.price_column(name, c)} AS price FROM model_master"
    for name, t in facts.TARIFFS.items() for c in facts.PRICED_COUNTRIES)


def price_list_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each model's regular, promo and clearance price per priced country, with names."""
    src = Sources(spark, sf_dir)
    return analytics.price_list(src.model_master, src.code_lists)


PRICE_LIST_BY_COUNTRY_SQL = "\nUNION ALL\n".join(
    f"""SELECT model_id, {c} AS country_id,
       (SELECT label FROM code_lists WHERE list_name = 'country' AND code = '{c}') AS country_name,
       price_regular_country{c} AS regular, price_promo_country{c} AS promo,
       price_clearance_country{c} AS clearance,
       CASE WHEN price_promo_country{c} IS NOT NULL AND price_regular_country{c} > 0
            THEN 1 - CAST(price_promo_country{c} AS DOUBLE) / CAST(price_regular_country{c} AS DOUBLE) END
         AS promo_discount
FROM model_master""" for c in facts.PRICED_COUNTRIES)


def sales_tariff_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per tariff matched by the sale's unit price, per month and priced country."""
    return analytics.sales_tariff_mix(*fact_inputs(Sources(spark, sf_dir)))


SALES_TARIFF_MIX_SQL = _LOOKUPS_SQL + """
, priced AS (
  SELECT k.month_id, k.country_id, k.units, k.unit_price,
    CASE k.country_id WHEN '1' THEN m.price_regular_country1 WHEN '2' THEN m.price_regular_country2
                      WHEN '3' THEN m.price_regular_country3 WHEN '4' THEN m.price_regular_country4 END AS regular,
    CASE k.country_id WHEN '1' THEN m.price_promo_country1 WHEN '2' THEN m.price_promo_country2
                      WHEN '3' THEN m.price_promo_country3 WHEN '4' THEN m.price_promo_country4 END AS promo,
    CASE k.country_id WHEN '1' THEN m.price_clearance_country1 WHEN '2' THEN m.price_clearance_country2
                      WHEN '3' THEN m.price_clearance_country3 WHEN '4' THEN m.price_clearance_country4
                      END AS clearance
  FROM counted k JOIN model_master m ON m.model_id = k.model_id
  WHERE k.country_id IN ('1', '2', '3', '4'))
SELECT month_id, country_id,
  CASE WHEN unit_price IS NULL THEN 'unknown' WHEN unit_price = regular THEN 'regular'
       WHEN unit_price = promo THEN 'promo' WHEN unit_price = clearance THEN 'clearance' ELSE 'other' END
    AS tariff,
  COUNT(*) AS n_rows, CAST(SUM(units) AS BIGINT) AS units
FROM priced GROUP BY ALL
"""


def returns_by_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sold and returned units and the return rate per family and month."""
    return analytics.returns_by_family(*fact_inputs(Sources(spark, sf_dir)))


RETURNS_BY_FAMILY_SQL = _LOOKUPS_SQL + """
SELECT month_id, family_id, sold, returned,
       CASE WHEN sold <> 0 THEN CAST(returned AS DOUBLE) / sold END AS return_rate
FROM (SELECT month_id, family_id,
             CAST(SUM(CASE WHEN units > 0 THEN units ELSE 0 END) AS BIGINT) AS sold,
             CAST(SUM(CASE WHEN units < 0 THEN -units ELSE 0 END) AS BIGINT) AS returned
      FROM counted WHERE units IS NOT NULL GROUP BY ALL)
"""


def zone_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact units and revenue per catchment zone and month."""
    src = Sources(spark, sf_dir)
    return analytics.zone_sales(facts.sales_fact(*fact_inputs(src)), src.store_master, src.code_lists)


ZONE_SALES_SQL = _LOOKUPS_SQL + """
, sz AS (SELECT DISTINCT s.store_id, z.code AS zone_code, z.label AS zone_name
         FROM (SELECT store_id, unnest(zone_codes) AS zc FROM store_master) s
         JOIN code_lists z ON z.list_name = 'zone' AND z.code = s.zc)
SELECT f.month_id, sz.zone_code, sz.zone_name, COUNT(DISTINCT f.store_id) AS n_stores,
       CAST(SUM(f.units) AS BIGINT) AS units, CAST(SUM(f.revenue) AS DECIMAL(28,2)) AS revenue
FROM fact f JOIN sz ON sz.store_id = f.store_id GROUP BY ALL
"""


def year_over_year_model_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each model's monthly units beside the same month a year earlier (2003-2004)."""
    src = Sources(spark, sf_dir)
    return analytics.year_over_year_model_sales(facts.sales_fact(*fact_inputs(src)), src.calendar_days)


YEAR_OVER_YEAR_MODEL_SALES_SQL = _LOOKUPS_SQL + """
, per AS (SELECT month_id, model_id, SUM(units) AS units FROM fact GROUP BY ALL),
both_years AS (
  SELECT COALESCE(a.month_id, b.month_id + 100) AS month_id, COALESCE(a.model_id, b.model_id) AS model_id,
         a.units, b.units AS prior_units
  FROM per a FULL JOIN per b ON a.month_id = b.month_id + 100 AND a.model_id = b.model_id)
SELECT month_id, model_id, CAST(units AS BIGINT) AS units, CAST(prior_units AS BIGINT) AS prior_units,
       CASE WHEN prior_units <> 0 THEN CAST(units AS DOUBLE) / prior_units - 1 END AS growth
FROM both_years
WHERE month_id BETWEEN 200301 AND 200412 AND month_id IN (SELECT month_id FROM calendar_days)
"""


def sales_anomaly_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store days far from the store's median revenue for the same weekday."""
    src = Sources(spark, sf_dir)
    return analytics.sales_anomaly_days(src.sale_rows, src.calendar_days, src.store_master)


SALES_ANOMALY_DAYS_SQL = """
WITH days AS (
  SELECT r.store_id, r.date_id, SUM(r.units * r.unit_price) AS revenue
  FROM sale_rows r JOIN calendar_days c ON c.date_id = r.date_id JOIN store_master s ON s.store_id = r.store_id
  WHERE r.units IS NOT NULL AND r.unit_price IS NOT NULL GROUP BY ALL),
base AS (SELECT store_id, dayofweek(date_id) AS dow, median(CAST(revenue AS DOUBLE)) AS baseline
         FROM days GROUP BY ALL)
SELECT d.store_id, d.date_id, CAST(d.revenue AS DECIMAL(28,2)) AS revenue, b.baseline
FROM days d JOIN base b ON b.store_id = d.store_id AND b.dow = dayofweek(d.date_id)
WHERE b.baseline > 0 AND (CAST(d.revenue AS DOUBLE) > 3 * b.baseline OR CAST(d.revenue AS DOUBLE) < b.baseline / 3)
"""


def approx_top_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models with at least 1% of their month's units."""
    return analytics.heavy_hitter_models(sales_fact_of(spark, sf_dir), 0.01)


def sale_rows_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Exactly ceil(1%) of each store's rows in each month, drawn uniformly."""
    return analytics.sample_sale_rows(Sources(spark, sf_dir).sale_rows, fraction, seed)


def fact_dimension_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales that disappear from a report which joins the fact with freshly loaded dimensions."""
    src = Sources(spark, sf_dir)
    keys = {name: source(src).select(f"{name}_id") for name, source in SOURCES.items()}
    keys["store"] = quality.single_zone_stores(src.store_master, src.code_lists).select("store_id")
    return quality.dimension_orphans(sales_fact_of(spark, sf_dir), keys)


FACT_DIMENSION_ORPHANS_SQL = _LOOKUPS_SQL + """
, zones AS (SELECT s.store_id, UNNEST(s.zone_codes) AS zone FROM store_master s),
dims AS (
  SELECT 'month' AS dimension, CAST(month_id AS VARCHAR) AS key_value FROM calendar_days
  UNION SELECT list_name, code FROM code_lists WHERE list_name IN ('country', 'province', 'family', 'fabric')
  UNION SELECT 'model', CAST(model_id AS VARCHAR) FROM model_master
  UNION SELECT 'store', CAST(store_id AS VARCHAR) FROM zones z
        JOIN code_lists c ON c.list_name = 'zone' AND c.code = z.zone GROUP BY store_id HAVING COUNT(*) = 1),
used AS (
  SELECT UNNEST([{'dimension': 'month', 'key_value': CAST(month_id AS VARCHAR)},
                 {'dimension': 'country', 'key_value': country_id},
                 {'dimension': 'province', 'key_value': province_id},
                 {'dimension': 'store', 'key_value': CAST(store_id AS VARCHAR)},
                 {'dimension': 'family', 'key_value': family_id},
                 {'dimension': 'fabric', 'key_value': fabric_id},
                 {'dimension': 'model', 'key_value': CAST(model_id AS VARCHAR)}]) AS k, units, revenue FROM fact)
SELECT k.dimension AS dimension, k.key_value AS key_value, COUNT(*) AS n_rows, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM used WHERE NOT EXISTS (SELECT 1 FROM dims d WHERE d.dimension = k.dimension AND d.key_value = k.key_value)
GROUP BY ALL
"""


def model_sales_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last sale of every model, when half and most of it was sold, and its best month."""
    return analytics.model_lifecycle(*fact_inputs(Sources(spark, sf_dir)))


MODEL_SALES_LIFECYCLE_SQL = _LOOKUPS_SQL + """
, days AS (SELECT model_id, date_id, month_id, SUM(units) AS u FROM counted WHERE units > 0 GROUP BY ALL),
run AS (SELECT *, SUM(u) OVER (PARTITION BY model_id ORDER BY date_id) AS sold, SUM(u) OVER (PARTITION BY model_id) AS total,
               SUM(u) OVER (PARTITION BY model_id, month_id) AS in_month FROM days),
peak AS (SELECT model_id, month_id FROM run QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY in_month DESC, month_id) = 1)
SELECT m.model_id, CAST(COALESCE(MAX(r.total), 0) AS BIGINT) AS units_sold, MIN(r.date_id) AS first_sold,
       MIN(r.date_id) FILTER (WHERE 2 * r.sold >= r.total) AS half_sold_on,
       MIN(r.date_id) FILTER (WHERE 10 * r.sold >= 9 * r.total) AS most_sold_on, MAX(r.date_id) AS last_sold,
       ANY_VALUE(p.month_id) AS peak_month
FROM model_master m LEFT JOIN run r ON r.model_id = m.model_id LEFT JOIN peak p ON p.model_id = m.model_id
GROUP BY m.model_id
"""


def abc_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models of each country in classes by their part in its revenue."""
    return analytics.abc_classes(sales_fact_of(spark, sf_dir))


ABC_MODELS_SQL = _LOOKUPS_SQL + """
, sums AS (SELECT country_id, model_id, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue FROM fact GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER w AS sales_rank, SUM(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS running,
             SUM(revenue) FILTER (WHERE revenue > 0) OVER (PARTITION BY country_id) AS total
           FROM sums WINDOW w AS (PARTITION BY country_id ORDER BY revenue DESC NULLS LAST, model_id))
SELECT country_id, model_id, revenue, sales_rank,
       CASE WHEN revenue IS NULL OR revenue <= 0 THEN 'C' WHEN (running - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class,
       CASE WHEN revenue > 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share
FROM ranked
"""

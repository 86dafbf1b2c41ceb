"""Point-of-sale jobs: the item catalogue, ticket audits and basket reports.

Each job takes the Spark session and the folder of raw tables. The ``_SQL``
constants state the same results in plain SQL over the raw tables; the test
suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.expressions import year_month
from storeledger.operators import analytics, facts, pos_sales, quality
from storeledger.operators.profile import profile_tables
from storeledger.plans.loads import LoadContext, write_by_month
from storeledger.sources.tables import RAW_TABLES, Sources
from storeledger.sources.warehouse import Warehouse, create_table

_CATALOG_SQL = """
WITH v AS (SELECT DISTINCT NULLIF(trim(code_1), '') AS p1, NULLIF(trim(code_2), '') AS p2, size_code, color_code
           FROM item_variants),
n AS (SELECT DISTINCT NULLIF(trim(code_1), '') AS p1, NULLIF(trim(code_2), '') AS p2, item_name FROM item_names),
catalog AS (
  SELECT DISTINCT NULLIF(concat_ws('', v.p1, v.p2), '') AS model_code, v.size_code, v.color_code, n.item_name
  FROM v LEFT JOIN n ON n.p1 = v.p1 AND n.p2 = v.p2)
"""

BUILD_ITEM_CATALOG_SQL = _CATALOG_SQL + "SELECT * FROM catalog"


def item_catalog_of(src: Sources) -> DataFrame:
    return facts.item_catalog(src.item_variants, src.item_names)


def build_item_catalog(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Build the item catalogue and store it as a new table (failing if it exists)."""
    catalog = item_catalog_of(Sources(spark, sf_dir))
    target = path or Warehouse.from_session(spark).new_location("item_catalog")
    return create_table(catalog, target)


def duplicate_ticket_headers(spark: SparkSession, sf_dir: str, excluded: str = "KARPIA") -> DataFrame:
    """Ticket keys seen more than once after joining shops and countries, one country excluded."""
    src = Sources(spark, sf_dir)
    return quality.duplicate_tickets(src.pos_ticket_heads, src.code_lists, excluded)


DUPLICATE_TICKET_HEADERS_SQL = """
WITH shops AS (
  SELECT TRY_CAST(ltrim(s.code, '01') AS INTEGER) AS store_no, trim(c.label) AS country
  FROM code_lists s JOIN code_lists c ON c.list_name = 'pos_country' AND c.code = s.parent_code
  WHERE s.list_name = 'pos_shop')
SELECT h.store_no, h.ticket_no, h.op_date, COUNT(*) AS repeats
FROM pos_ticket_heads h JOIN shops ON shops.store_no = h.store_no
WHERE NULLIF(shops.country, '') IS NOT NULL AND shops.country <> 'KARPIA'
GROUP BY ALL HAVING COUNT(*) <> 1
"""


def lines_per_ticket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tickets have each line count, counted as the legacy audit did."""
    src = Sources(spark, sf_dir)
    return quality.lines_per_ticket(src.pos_ticket_heads, src.pos_ticket_lines)


LINES_PER_TICKET_SQL = """
SELECT n AS n_lines, COUNT(*) AS n_tickets FROM (
  SELECT h.store_no, h.ticket_no, h.op_date, COUNT(*) AS n
  FROM pos_ticket_heads h LEFT JOIN pos_ticket_lines l
    ON l.store_no = h.store_no AND l.ticket_no = h.ticket_no AND l.op_date = h.op_date
  GROUP BY ALL) GROUP BY n
"""


def unknown_ticket_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shop numbers on ticket headers with no point-of-sale shop record."""
    src = Sources(spark, sf_dir)
    return quality.unknown_stores(src.pos_ticket_heads, src.code_lists)


UNKNOWN_TICKET_STORES_SQL = """
SELECT DISTINCT h.store_no FROM pos_ticket_heads h
WHERE NOT EXISTS (SELECT 1 FROM code_lists s WHERE s.list_name = 'pos_shop'
                  AND TRY_CAST(substr(s.code, 5, 4) AS INTEGER) = h.store_no)
"""


def empty_tickets_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Header rows without lines, per shop type and its label."""
    src = Sources(spark, sf_dir)
    return quality.empty_tickets_by_type(src.pos_ticket_heads, src.pos_ticket_lines, src.code_lists)


EMPTY_TICKETS_BY_TYPE_SQL = """
SELECT s.kind AS store_type,
       CASE s.kind WHEN 'F' THEN 'Franquicia' WHEN 'D' THEN 'Deposito' WHEN 'N' THEN 'Normal'
                   WHEN 'A' THEN 'Almacen' ELSE 'Otros' END AS type_label,
       COUNT(*) AS n_tickets
FROM pos_ticket_heads h
LEFT JOIN code_lists s ON s.list_name = 'pos_shop' AND TRY_CAST(substr(s.code, 5, 4) AS INTEGER) = h.store_no
WHERE NOT EXISTS (SELECT 1 FROM pos_ticket_lines l
                  WHERE l.store_no = h.store_no AND l.ticket_no = h.ticket_no AND l.op_date = h.op_date)
GROUP BY ALL
"""


def unknown_line_items(spark: SparkSession, sf_dir: str, limit: int = 14999) -> DataFrame:
    """Ticket lines whose item is not catalogued, placeholder always reported, capped."""
    src = Sources(spark, sf_dir)
    return quality.unknown_items(src.pos_ticket_lines, item_catalog_of(src), limit=limit)


UNKNOWN_LINE_ITEMS_SQL = _CATALOG_SQL + """
SELECT l.model_code, l.size_code, l.color_code FROM pos_ticket_lines l
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.model_code = l.model_code AND c.size_code = l.size_code
                  AND c.color_code = l.color_code AND l.model_code <> '03000000')
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT 14999
"""


def ticket_total_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tickets whose header total differs from their lines' total."""
    src = Sources(spark, sf_dir)
    return quality.ticket_total_mismatch(src.pos_ticket_heads, src.pos_ticket_lines)


TICKET_TOTAL_MISMATCH_SQL = """
WITH h AS (
  SELECT store_no, ticket_no, op_date,
         (COUNT(DISTINCT total_amount) > 1 OR (COUNT(total_amount) > 0 AND COUNT(total_amount) < COUNT(*)))
           AS copies_disagree,
         MAX(total_amount) AS total
  FROM pos_ticket_heads GROUP BY ALL),
l AS (SELECT store_no, ticket_no, op_date, SUM(line_amount) AS lines
      FROM (SELECT DISTINCT * FROM pos_ticket_lines) GROUP BY ALL),
j AS (
  SELECT h.store_no, h.ticket_no, h.op_date,
         CASE WHEN h.copies_disagree THEN NULL ELSE h.total END AS header_total,
         CAST(COALESCE(l.lines, 0) AS DECIMAL(28,2)) AS lines_total, h.copies_disagree
  FROM h LEFT JOIN l USING (store_no, ticket_no, op_date))
SELECT * FROM j WHERE header_total IS NULL OR header_total <> lines_total OR copies_disagree
"""


def basket_size_by_shop_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean lines and units per ticket by shop type and month."""
    src = Sources(spark, sf_dir)
    return analytics.basket_size_by_shop_type(src.pos_ticket_heads, src.pos_ticket_lines, src.code_lists)


BASKET_SIZE_BY_SHOP_TYPE_SQL = """
WITH per AS (SELECT store_no, ticket_no, op_date, COUNT(*) AS n_lines, SUM(units) AS units
             FROM (SELECT DISTINCT * FROM pos_ticket_lines) GROUP BY ALL),
t AS (SELECT DISTINCT store_no, ticket_no, op_date FROM pos_ticket_heads)
SELECT CAST(year(t.op_date) * 100 + month(t.op_date) AS INTEGER) AS op_month, s.kind AS store_type,
       COUNT(*) AS n_tickets, AVG(COALESCE(per.n_lines, 0)) AS mean_lines, AVG(COALESCE(per.units, 0)) AS mean_units
FROM t LEFT JOIN per USING (store_no, ticket_no, op_date)
LEFT JOIN code_lists s ON s.list_name = 'pos_shop' AND TRY_CAST(substr(s.code, 5, 4) AS INTEGER) = t.store_no
GROUP BY ALL
"""


def catalog_coverage_by_shop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each shop's lines whose item is catalogued, per month."""
    src = Sources(spark, sf_dir)
    return analytics.catalog_coverage_by_shop(src.pos_ticket_lines, item_catalog_of(src))


CATALOG_COVERAGE_BY_SHOP_SQL = _CATALOG_SQL + """
, keys AS (SELECT DISTINCT model_code, size_code, color_code FROM catalog)
SELECT l.store_no, CAST(year(l.op_date) * 100 + month(l.op_date) AS INTEGER) AS op_month, COUNT(*) AS n_lines,
       COUNT(k.model_code) AS n_covered, COUNT(*) FILTER (WHERE l.model_code = '03000000') AS n_placeholder,
       COUNT(k.model_code) / COUNT(*) AS coverage
FROM pos_ticket_lines l LEFT JOIN keys k
  ON k.model_code = l.model_code AND k.size_code = l.size_code AND k.color_code = l.color_code
GROUP BY ALL
"""


def approx_distinct_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct tickets per shop and month."""
    return analytics.approx_distinct_tickets(Sources(spark, sf_dir).pos_ticket_heads)


def approx_distinct_items_per_shop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct (model, size, colour) items sold per shop and year."""
    return analytics.approx_distinct_items_per_shop(Sources(spark, sf_dir).pos_ticket_lines)


def single_zone_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores with exactly one listed catchment zone, with its name."""
    src = Sources(spark, sf_dir)
    return quality.single_zone_stores(src.store_master, src.code_lists)


SINGLE_ZONE_STORES_SQL = """
WITH b AS (SELECT s.store_id, z.label FROM (SELECT store_id, unnest(zone_codes) AS zc FROM store_master) s
           JOIN code_lists z ON z.list_name = 'zone' AND z.code = s.zc),
one AS (SELECT store_id, MAX(label) AS zone_name FROM b GROUP BY store_id HAVING COUNT(*) = 1)
SELECT s.store_id, s.store_name, s.store_type, s.province_code, s.salesperson, one.zone_name
FROM store_master s JOIN one USING (store_id)
"""


def sales_grain_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts per fact key after the grain audit's joins, descending."""
    src = Sources(spark, sf_dir)
    return quality.sales_grain_counts(src.sale_rows, src.calendar_days, src.model_master, src.code_lists,
                                      src.store_master)


SALES_GRAIN_COUNTS_SQL = """
WITH months AS (SELECT DISTINCT month_id, year_num, month_num, month_name FROM calendar_days),
zb AS (SELECT s.store_id FROM (SELECT store_id, unnest(zone_codes) AS zc FROM store_master) s
       JOIN code_lists z ON z.list_name = 'zone' AND z.code = s.zc)
SELECT mo.month_id, p.parent_code AS country_id, p.code AS province_id, st.store_id, m.family_id,
       m.fabric_id, m.model_id, COUNT(*) AS n_rows
FROM sale_rows r
JOIN calendar_days c ON c.date_id = r.date_id
JOIN months mo ON mo.month_num = month(r.date_id)
JOIN model_master m ON m.model_id = r.model_id
JOIN code_lists fam ON fam.list_name = 'family' AND fam.code = m.family_id
JOIN code_lists fab ON fab.list_name = 'fabric' AND fab.code = m.fabric_id
JOIN store_master st ON st.store_id = r.store_id
JOIN code_lists p ON p.list_name = 'province' AND p.code = st.province_code
JOIN code_lists cty ON cty.list_name = 'country' AND cty.code = p.parent_code
JOIN zb ON zb.store_id = st.store_id
GROUP BY ALL
"""


def model_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models and stores whose codes are not in the code lists."""
    src = Sources(spark, sf_dir)
    return quality.orphan_keys(src.model_master, src.store_master, src.code_lists)


MODEL_ORPHAN_KEYS_SQL = """
SELECT 'model' AS entity, model_id AS entity_id, 'family_id' AS column_name, family_id AS value FROM model_master
WHERE family_id NOT IN (SELECT code FROM code_lists WHERE list_name = 'family') OR family_id IS NULL
UNION ALL
SELECT 'model', model_id, 'fabric_id', fabric_id FROM model_master
WHERE fabric_id IS NOT NULL AND fabric_id NOT IN (SELECT code FROM code_lists WHERE list_name = 'fabric')
UNION ALL
SELECT 'store', store_id, 'province_code', province_code FROM store_master
WHERE province_code IS NULL OR province_code NOT IN (SELECT code FROM code_lists WHERE list_name = 'province')
"""


def column_pattern_search(spark: SparkSession, sf_dir: str, column_pattern: str | None = "id",
                          table_pattern: str | None = "sale") -> DataFrame:
    """Columns of the raw tables whose name contains a pattern, optionally in matching tables."""
    src = Sources(spark, sf_dir)
    catalog = quality.column_catalog({name: getattr(src, name) for name in RAW_TABLES})
    return quality.pattern_search(catalog, column_pattern, table_pattern)


def frequent_baskets(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("model_code") != quality.PLACEHOLDER_MODEL)
            .select(*quality.TICKET_KEY, "model_code").distinct())


COLUMN_PATTERN_SEARCH_SQL = """
SELECT upper(table_name) AS table_name, upper(column_name) AS column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('sale_rows', 'calendar_days', 'code_lists', 'model_master', 'store_master', 'pos_ticket_heads',
                     'pos_ticket_lines', 'item_variants', 'item_names', 'step_calls', 'run_log', 'run_errors')
  AND upper(column_name) LIKE '%ID%' AND upper(table_name) LIKE '%SALE%'
"""


def load_pos_sales_fact(spark: SparkSession, sf_dir: str, ctx: LoadContext | None = None) -> DataFrame:
    """Monthly point-of-sale sales of each item and shop; lines without a header go to a table of their own."""
    src = Sources(spark, sf_dir)
    lines = pos_sales.orphan_lines(src.pos_ticket_heads, src.pos_ticket_lines).withColumn("op_month", year_month("op_date"))
    fact = pos_sales.pos_sales_fact(src.pos_ticket_heads, src.pos_ticket_lines, src.code_lists)
    return write_by_month(ctx or LoadContext.for_session(spark), {"fact_pos_sales": fact, "pos_lines_without_header": lines},
                          "op_month", "load_pos_sales_fact")["fact_pos_sales"]


_POS_FACT_SQL = """
WITH counted AS (
  SELECT DISTINCT l.* FROM pos_ticket_lines l
  WHERE EXISTS (SELECT 1 FROM pos_ticket_heads h WHERE h.store_no = l.store_no AND h.ticket_no = l.ticket_no
                AND h.op_date = l.op_date)),
pos_fact AS (
  SELECT CAST(year(c.op_date) * 100 + month(c.op_date) AS INTEGER) AS op_month, s.parent_code AS country_code,
         s.kind AS store_type, c.store_no, c.model_code, c.size_code, c.color_code,
         COUNT(DISTINCT (c.ticket_no, c.op_date)) AS n_tickets, CAST(SUM(c.units) AS BIGINT) AS units,
         CAST(SUM(c.line_amount) AS DECIMAL(28,2)) AS amount
  FROM counted c LEFT JOIN code_lists s
    ON s.list_name = 'pos_shop' AND s.code = '0001' || printf('%04d', c.store_no)
  GROUP BY ALL)
"""

LOAD_POS_SALES_FACT_SQL = _POS_FACT_SQL + "SELECT * FROM pos_fact"


def size_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the units of each product section and shop type are spread over sizes."""
    src = Sources(spark, sf_dir)
    return pos_sales.size_curves(pos_sales.pos_sales_fact(src.pos_ticket_heads, src.pos_ticket_lines, src.code_lists))


SIZE_CURVES_SQL = _POS_FACT_SQL + """
, sizes AS (SELECT substr(model_code, 1, 2) AS section, store_type, size_code, CAST(SUM(units) AS BIGINT) AS units
            FROM pos_fact WHERE model_code <> '03000000' GROUP BY ALL),
totals AS (SELECT *, SUM(units) OVER (PARTITION BY section, store_type) AS total FROM sizes)
SELECT section, store_type, size_code, units,
       CASE WHEN total > 0 THEN CAST(units AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM totals
"""


def profile_raw_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and text lengths of every column of the raw tables."""
    src = Sources(spark, sf_dir)
    return profile_tables({name: getattr(src, name) for name in RAW_TABLES})

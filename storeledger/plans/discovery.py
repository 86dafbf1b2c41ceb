"""What belongs together though nobody declared it: keys between raw tables, and products of both systems.

The ``_SQL`` constant states its result in plain SQL over the raw tables; the test suite checks the job against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.expressions import concat_skip_null, trim_to_null
from storeledger.operators.key_links import key_links, values_of_tables
from storeledger.operators.name_match import similar_names
from storeledger.sources import codes
from storeledger.sources.tables import RAW_TABLES, Sources
from storeledger.sources.warehouse import Warehouse


def find_key_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns of the raw tables that take their values from a key of another column, and the rows that break it."""
    src = Sources(spark, sf_dir)
    values = values_of_tables({name: getattr(src, name) for name in RAW_TABLES if name != "code_lists"}, src.code_lists)
    # The counted values are read several times, the raw tables only once.
    return key_links(Warehouse.from_session(spark).write_new(values, "column_values"))


def match_items_to_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the legacy catalogue and warehouse models with similar names, every such pair."""
    src = Sources(spark, sf_dir)
    items = src.item_names.select(
        concat_skip_null(trim_to_null("code_1"), trim_to_null("code_2")).alias("id"), F.col("item_name").alias("name"))
    families = codes.families(src.code_lists).dropDuplicates(["family_id"])
    models = src.model_master.join(families, "family_id", "left").select(
        F.col("model_id").alias("id"), F.concat_ws(" ", "family_name", "model_name").alias("name"))
    return similar_names(items.where("id is not null"), models).select(
        F.col("left_id").alias("model_code"), F.col("right_id").alias("model_id"), "similarity")


MATCH_ITEMS_TO_MODELS_SQL = """
WITH named AS (
  SELECT 'i' AS side, NULLIF(concat_ws('', NULLIF(trim(code_1), ''), NULLIF(trim(code_2), '')), '') AS id, item_name AS name
  FROM item_names WHERE item_name IS NOT NULL
  UNION SELECT 'm', CAST(m.model_id AS VARCHAR), concat_ws(' ', f.label, m.model_name)
  FROM model_master m LEFT JOIN (SELECT DISTINCT code, label FROM code_lists WHERE list_name = 'family') f ON f.code = m.family_id),
words AS (SELECT side, id, name, unnest(regexp_split_to_array(lower(name), '\\s+')) AS word FROM named WHERE id IS NOT NULL),
pieces AS (SELECT DISTINCT side, id, name, substr('  ' || word || ' ', i, 3) AS piece
           FROM (SELECT *, unnest(range(1, length(word) + 2)) AS i FROM words WHERE word <> '')),
sizes AS (SELECT side, id, name, COUNT(*) AS n FROM pieces GROUP BY ALL),
shared AS (SELECT a.id AS item, a.name AS item_name, b.id AS model, b.name AS model_name, COUNT(*) AS n
           FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.side = 'i' AND b.side = 'm' GROUP BY ALL)
SELECT s.item AS model_code, CAST(s.model AS BIGINT) AS model_id, MAX(s.n / (a.n + b.n - s.n)) AS similarity
FROM shared s JOIN sizes a ON a.side = 'i' AND a.id = s.item AND a.name = s.item_name
JOIN sizes b ON b.side = 'm' AND b.id = s.model AND b.name = s.model_name
WHERE 5 * s.n >= 4 * (a.n + b.n - s.n) GROUP BY ALL
"""

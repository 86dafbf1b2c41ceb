"""Data-quality audits of the point-of-sale feed, the sales grain and the logs.

Each audit is a DataFrame over whole tables. Ticket audits aggregate each
side by the ticket key before joining, so a ticket's lines are never
multiplied by its repeated headers in a shuffle, and the join reuses the
aggregation's hash partitioning.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.expressions import (
    like_contains,
    shop_number_sliced,
    shop_number_stripped,
    shop_type_label,
    trim_to_null,
)
from storeledger.operators.facts import FACT_KEYS, store_lookup
from storeledger.sources import codes

TICKET_KEY = ["store_no", "ticket_no", "op_date"]
PLACEHOLDER_MODEL = "03000000"


def duplicate_tickets(heads: DataFrame, code_lists: DataFrame, exclude_country: str | None,
                      store_key: str = "stripped") -> DataFrame:
    """Ticket keys with more than one row after joining shops and their countries.

    The legacy shop number strips every leading '0' and '1' of the shop code,
    so '00010123' and '00010023' both read 23 and make false duplicates;
    ``store_key='sliced'`` reads characters 5-8 instead. Rows whose trimmed
    country label is NULL or equals ``exclude_country`` are left out.
    """
    number = shop_number_stripped("shop_code") if store_key == "stripped" else shop_number_sliced("shop_code")
    shops = (codes.pos_shops(code_lists)
             .join(codes.pos_countries(code_lists), "pos_country")
             .select(number.alias("store_no"), trim_to_null("pos_country_name").alias("country")))
    shops = shops.where(F.col("country").isNotNull())
    if exclude_country is not None:
        shops = shops.where(F.col("country") != F.lit(exclude_country))
    # Count header copies per key first, then multiply by the matching shops.
    copies = heads.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("copies"))
    shop_matches = shops.groupBy("store_no").agg(F.count(F.lit(1)).alias("shops"))
    return (copies.join(shop_matches, "store_no")
            .select(*TICKET_KEY, (F.col("copies") * F.col("shops")).alias("repeats"))
            .where(F.col("repeats") != 1)
            .orderBy(F.col("repeats").desc(), *TICKET_KEY))


def lines_per_ticket(heads: DataFrame, lines: DataFrame, exact: bool = False) -> DataFrame:
    """Histogram (n_lines, n_tickets) of lines per ticket, ascending.

    As the legacy audit counts over a left join, h header copies with l lines
    give h x max(l, 1); ``exact=True`` counts l. Lines without a header are ignored.
    """
    h = heads.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("h"))
    n_lines = lines.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("l"))
    per = h.join(n_lines, TICKET_KEY, "left").select(
        (F.coalesce("l", F.lit(0)) if exact
         else F.col("h") * F.greatest(F.coalesce("l", F.lit(0)), F.lit(1))).cast("bigint").alias("n_lines"))
    return per.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_tickets")).orderBy("n_lines")


def unknown_stores(heads: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Distinct shop numbers on headers that match no shop (characters 5-8 of its code)."""
    shops = codes.pos_shops(code_lists).select(shop_number_sliced("shop_code").alias("store_no"))
    return (heads.select("store_no").distinct()
            .join(shops, "store_no", "left_anti")
            .orderBy(F.asc_nulls_last("store_no")))


def empty_tickets_by_type(heads: DataFrame, lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Header rows with no line, counted per shop type with its label."""
    shops = codes.pos_shops(code_lists).select(shop_number_sliced("shop_code").alias("store_no"),
                                               F.col("shop_type").alias("store_type"))
    empty = heads.select(*TICKET_KEY).join(lines.select(*TICKET_KEY).distinct(), TICKET_KEY, "left_anti")
    return (empty.join(shops, "store_no", "left")
            .groupBy("store_type").agg(F.count(F.lit(1)).alias("n_tickets"))
            .select("store_type", shop_type_label("store_type").alias("type_label"), "n_tickets"))


def unknown_items(lines: DataFrame, catalog: DataFrame, sentinel: str = PLACEHOLDER_MODEL,
                  limit: int | None = 14999, skip_sentinel: bool = False) -> DataFrame:
    """Ticket lines whose (model, size, colour) is not catalogued.

    As in the legacy audit the placeholder test sits inside the join
    condition, so placeholder lines are always reported; ``skip_sentinel``
    drops them instead. Repeats each give a row; the cap keeps the first rows
    in code order (a top-k, not an arbitrary sample).
    """
    cat = catalog.select("model_code", "size_code", "color_code").where(F.col("model_code") != F.lit(sentinel))
    out = lines.select("model_code", "size_code", "color_code").join(
        cat.distinct(), ["model_code", "size_code", "color_code"], "left_anti")
    if skip_sentinel:
        out = out.where(F.col("model_code") != F.lit(sentinel))
    out = out.orderBy(*[F.asc_nulls_last(c) for c in ("model_code", "size_code", "color_code")])
    return out.limit(limit) if limit is not None else out


def constraint_violations(child: DataFrame, parent: DataFrame, fk: str, parent_key: str,
                          not_null: list[str], max_len: dict[str, int]) -> DataFrame:
    """One row per broken rule per child row: the child's columns and ``rule``.

    Rules: 'not_null' for each listed column, 'foreign_key' when the (non-NULL)
    reference has no parent, 'max_length' when a text is too long.
    """
    parents = parent.select(F.col(parent_key).alias("__parent")).distinct().withColumn("__has_parent", F.lit(True))
    joined = child.join(parents, child[fk] == F.col("__parent"), "left")
    rules: list[Column] = [F.when(F.col(c).isNull(), F.lit("not_null")) for c in not_null]
    rules.append(F.when(F.col(fk).isNotNull() & F.col("__has_parent").isNull(), F.lit("foreign_key")))
    rules += [F.when(F.length(c) > n, F.lit("max_length")) for c, n in max_len.items()]
    return (joined.select(*child.columns, F.explode(F.array_compact(F.array(*rules))).alias("rule")))


def orphan_keys(models: DataFrame, stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Models with an unlisted family or fabric, stores with an unlisted province."""
    fam = codes.families(code_lists).select(F.col("family_id").alias("__f"))
    fab = codes.fabrics(code_lists).select(F.col("fabric_id").alias("__b"))
    prv = codes.provinces(code_lists).select(F.col("province_id").alias("__p"))
    m = (models.select("model_id", "family_id", "fabric_id")
         .join(fam, F.col("family_id") == F.col("__f"), "left")
         .join(fab, F.col("fabric_id") == F.col("__b"), "left"))
    bad_family = m.where(F.col("__f").isNull()).select(
        F.lit("model").alias("entity"), F.col("model_id").alias("entity_id"),
        F.lit("family_id").alias("column_name"), F.col("family_id").alias("value"))
    bad_fabric = m.where(F.col("fabric_id").isNotNull() & F.col("__b").isNull()).select(
        F.lit("model"), "model_id", F.lit("fabric_id"), "fabric_id")
    bad_province = (stores.select("store_id", "province_code")
                    .join(prv, F.col("province_code") == F.col("__p"), "left_anti")
                    .select(F.lit("store"), "store_id", F.lit("province_code"), "province_code"))
    return bad_family.unionByName(bad_fabric.toDF(*bad_family.columns)).unionByName(
        bad_province.toDF(*bad_family.columns))


def column_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type) of each table, names upper-cased.

    Built from the tables' schemas, which Spark already holds; this is a few
    dozen rows, not data.
    """
    rows = [(name.upper(), f.name.upper(), f.dataType.simpleString())
            for name, df in tables.items() for f in df.schema.fields]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def pattern_search(catalog: DataFrame, column_pattern: str | None, table_pattern: str | None = None) -> DataFrame:
    """Rows whose column (and, if given, table) name is LIKE '%PATTERN%'.

    A NULL pattern skips that test; '_' stays a one-character wildcard.
    """
    tests = []
    if column_pattern is not None:
        tests.append(like_contains("column_name", column_pattern))
    if table_pattern is not None:
        tests.append(like_contains("table_name", table_pattern))
    return catalog.where(reduce(and_, tests)) if tests else catalog


def ticket_total_mismatch(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Tickets whose header total is NULL, disagrees between copies, or differs
    from the sum of its distinct line amounts (0 when it has no lines)."""
    h = heads.groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.count("total_amount").alias("__with_total"),
        F.count_distinct("total_amount").alias("__distinct_totals"),
        F.max("total_amount").alias("__total"))
    disagree = (F.col("__distinct_totals") > 1) | ((F.col("__with_total") > 0) & (F.col("__with_total") < F.col("__copies")))
    lt = lines.distinct().groupBy(*TICKET_KEY).agg(F.sum("line_amount").alias("__lines"))
    joined = h.join(lt, TICKET_KEY, "left")
    header_total = F.when(disagree, F.lit(None)).otherwise(F.col("__total"))
    lines_total = F.coalesce(F.col("__lines"), F.lit(0)).cast("decimal(28,2)")
    out = joined.select(*TICKET_KEY, header_total.alias("header_total"), lines_total.alias("lines_total"),
                        disagree.alias("copies_disagree"))
    return out.where(F.col("header_total").isNull() | (F.col("header_total") != F.col("lines_total"))
                     | F.col("copies_disagree"))


def zone_bridge(stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """(store_id, zone_code, zone_name): one row per zone_codes element that is a listed zone.

    A repeated element gives a row each time; NULL or empty lists give none.
    """
    return (stores.select("store_id", F.explode("zone_codes").alias("zone_code"))
            .join(codes.zones(code_lists), "zone_code"))


def single_zone_stores(stores: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Stores with exactly one listed zone element, with that zone's full name."""
    per_store = (zone_bridge(stores, code_lists).groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("__n"), F.max("zone_name").alias("zone_name"))
                 .where(F.col("__n") == 1))
    return (stores.select("store_id", "store_name", "store_type", "province_code", "salesperson")
            .join(per_store.select("store_id", "zone_name"), "store_id"))


def sales_grain_counts(sales: DataFrame, calendar: DataFrame, models: DataFrame, code_lists: DataFrame,
                       stores: DataFrame, month_join: str = "month_number") -> DataFrame:
    """Joined row count per fact key after the grain audit's joins, descending.

    Like the legacy audit, months join on month number alone, so a sale counts
    once under that month of every year in the calendar
    (``month_join='calendar'`` uses the sale's own month); the fabric must be
    listed; each listed zone element of the store adds a row.

    Sale rows with a calendar date are counted per (month number, store,
    model) before any fan-out join. Each later join either fans a row out to
    distinct months or matches one row, so (month, store, model) stays unique
    and the count is the partial count times the store's zone rows, with no
    second aggregation.
    """
    month_key = F.month("date_id") if month_join != "calendar" else F.col("month_id")
    per_key = (sales.select("date_id", "store_id", "model_id")
               .join(calendar.select("date_id", "month_id"), "date_id")
               .groupBy(month_key.alias("__month"), "store_id", "model_id").agg(F.count(F.lit(1)).alias("n")))
    if month_join != "calendar":
        months = calendar.select("month_id", F.col("month_num").alias("__month")).distinct()
    else:
        months = calendar.select("month_id", F.col("month_id").alias("__month")).distinct()
    per_key = per_key.join(months, "__month")
    mdl = (models.select("model_id", "family_id", "fabric_id")
           .join(codes.families(code_lists).select("family_id"), "family_id")
           .join(codes.fabrics(code_lists).select("fabric_id"), "fabric_id"))
    zones_per_store = zone_bridge(stores, code_lists).groupBy("store_id").agg(F.count(F.lit(1)).alias("z"))
    geo = store_lookup(stores, code_lists).join(zones_per_store, "store_id")
    counted = per_key.join(mdl, "model_id").join(geo, "store_id")
    return (counted.select(*FACT_KEYS, (F.col("n") * F.col("z")).cast("bigint").alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), *FACT_KEYS))


def dimension_orphans(fact: DataFrame, dimension_keys: dict[str, DataFrame]) -> DataFrame:
    """Fact rows and measures that a join with a dimension loses, per missing key.

    ``dimension_keys`` holds, for each dimension, its one-column table of keys; the fact has the same column.
    The fact is read once and added up by each of its keys, so only distinct keys meet the dimensions.
    """
    keys = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(df.columns[0]).cast("string").alias("key_value"))
        for name, df in dimension_keys.items()])).alias("k")
    totals = fact.select(keys, "units", "revenue").groupBy("k.dimension", "k.key_value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    listed = reduce(DataFrame.unionAll, [
        df.select(F.lit(name).alias("dimension"), F.col(df.columns[0]).cast("string").alias("key_value"))
        for name, df in dimension_keys.items()])
    return totals.join(listed, ["dimension", "key_value"], "left_anti")

"""Hand-worked cases of the load and audit rules, on small tables built here.

Codes, names and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.operators import dimensions as dims
from storeledger.operators import facts, logs, quality
from storeledger.operators.merge import sync_dimension, upsert

T = dt.datetime(2024, 2, 1)
CREATED = dt.datetime(2024, 1, 1)
DIM = "family_id string, family_name string, created_at timestamp_ntz, modified_at timestamp_ntz, " \
      "retired_at timestamp_ntz"
SRC = "family_id string, family_name string"


def rows_by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_change_to_or_from_null_goes_unseen(spark):
    dim = spark.createDataFrame([("1", None, CREATED, None, None)], DIM)
    src = spark.createDataFrame([("1", "Coats")], SRC)
    out = rows_by_key(sync_dimension(dim, src, ["family_id"], ["family_name"], T), "family_id")
    assert out["1"]["family_name"] is None and out["1"]["modified_at"] is None
    safe = rows_by_key(sync_dimension(dim, src, ["family_id"], ["family_name"], T, null_safe=True), "family_id")
    assert safe["1"]["family_name"] == "Coats" and safe["1"]["modified_at"] == T


def test_update_overwrites_every_attribute_nulls_included(spark):
    schema = "province_id string, province_name string, country_id string, created_at timestamp_ntz, " \
             "modified_at timestamp_ntz, retired_at timestamp_ntz"
    dim = spark.createDataFrame([("1", "North", "1", CREATED, None, None)], schema)
    src = spark.createDataFrame([("1", None, "2")], "province_id string, province_name string, country_id string")
    out = sync_dimension(dim, src, ["province_id"], ["province_name", "country_id"], T).first()
    assert (out["province_name"], out["country_id"], out["modified_at"]) == (None, "2", T)


def test_retire_restamps_and_returning_key_stays_retired(spark):
    old = dt.datetime(2024, 1, 15)
    dim = spark.createDataFrame([("1", "Coats", CREATED, None, old), ("2", "Hats", CREATED, None, old)], DIM)
    src = spark.createDataFrame([("1", "Jackets")], SRC)
    out = rows_by_key(sync_dimension(dim, src, ["family_id"], ["family_name"], T, with_action=True), "family_id")
    assert out["2"]["retired_at"] == T and out["2"]["action"] == "retire"
    assert out["1"]["family_name"] == "Jackets" and out["1"]["retired_at"] == old
    assert out["1"]["modified_at"] == T and out["1"]["action"] == "update"
    revived = rows_by_key(sync_dimension(dim, src, ["family_id"], ["family_name"], T, revive=True,
                                         restamp=False), "family_id")
    assert revived["1"]["retired_at"] is None and revived["2"]["retired_at"] == old


def test_new_model_enters_without_season(spark):
    schema = "model_id bigint, model_name string, season string, family_id string, fabric_id string"
    src = spark.createDataFrame([(7, "Coat", "S1", "ABR", "01")], schema)
    empty = spark.createDataFrame([], schema + ", created_at timestamp_ntz, modified_at timestamp_ntz, "
                                           "retired_at timestamp_ntz")
    first = dims.sync_named("model", empty, src, T)
    second = dims.sync_named("model", first, src, T + dt.timedelta(days=1))
    assert first.first()["season"] is None and second.first()["season"] is None
    assert first.first()["created_at"] == T


@pytest.mark.parametrize("rows", [[("1", "a"), ("1", "b")], [(None, "a")]])
def test_repeated_or_null_source_key_fails(spark, rows):
    dim = spark.createDataFrame([], DIM)
    src = spark.createDataFrame(rows, SRC)
    with pytest.raises(Exception, match="key"):
        sync_dimension(dim, src, ["family_id"], ["family_name"], T).collect()


def test_sync_equals_update_insert_retire_in_turn(spark, sf001):
    from storeledger.sources.tables import Sources
    src = dims.model_source(Sources(spark, sf001).model_master)
    dim = dims.sync_named("model", src.limit(0).select(
        "*", *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("created_at", "modified_at", "retired_at")]),
        src.where(F.col("model_id") % 3 != 0), T)
    again = dims.sync_named("model", dim, src.where(F.col("model_id") % 2 != 0), T)
    actions = dims.sync_named("model", dim, src.where(F.col("model_id") % 2 != 0), T, with_action=True)
    counts = {r["action"]: r["count"] for r in actions.groupBy("action").count().collect()}
    assert counts.get("retire", 0) == dim.join(src.where(F.col("model_id") % 2 != 0), "model_id", "left_anti").count()
    assert again.count() == dim.count() + counts.get("insert", 0)
    # A second load of the same snapshot changes nothing.
    assert again.exceptAll(dims.sync_named("model", again, src.where(F.col("model_id") % 2 != 0), T)).count() == 0


STORES = "store_id bigint, store_name string, store_type string, province_code string, salesperson string, " \
         "zone_codes array<string>"
ZONES = [("zone", "Z1", "Zone one with a rather long name", None, None),
         ("zone", "Z2", "Zone two", None, None)]
CODES = "list_name string, code string, label string, parent_code string, kind string"


def test_single_zone_stores_and_store_sync(spark):
    stores = spark.createDataFrame([
        (1, "A", "P", "101", "V1", ["Z1"]), (2, "B", "P", "101", "V1", ["Z1", "Z2"]),
        (3, "C", "P", "101", "V1", []), (4, "D", "P", "101", "V1", ["Z1", "Z1"]),
        (5, "E", "P", "101", "V1", ["Z2", "Z9"]), (6, "F", "P", "101", "V1", None)], STORES)
    code_lists = spark.createDataFrame(ZONES, CODES)
    single = {r["store_id"]: r["zone_name"] for r in quality.single_zone_stores(stores, code_lists).collect()}
    assert single == {1: "Zone one with a rather long name", 5: "Zone two"}
    dim_schema = "store_id bigint, store_name string, store_type string, province_code string, " \
                 "salesperson string, zone_name string, created_at timestamp_ntz, modified_at timestamp_ntz, " \
                 "retired_at timestamp_ntz"
    dim = spark.createDataFrame([(2, "old B", "P", "101", "V1", "Zone one", CREATED, None, None),
                                 (9, "Gone", "P", "101", "V1", "Zone two", CREATED, None, None)], dim_schema)
    out = rows_by_key(dims.sync_store_dimension(dim, stores, code_lists, T), "store_id")
    assert set(out) == {1, 2, 5, 9}
    assert out[1]["zone_name"] == "Zone one with a rather lo" and out[1]["created_at"] == T
    assert out[2]["store_name"] == "old B" and out[2]["modified_at"] is None and out[2]["retired_at"] is None
    assert out[9]["retired_at"] == T


def test_unchanged_store_is_still_stamped_modified(spark):
    stores = spark.createDataFrame([(1, "A" * 30, "P", "101", "V1", ["Z2"])], STORES)
    code_lists = spark.createDataFrame(ZONES, CODES)
    dim = spark.createDataFrame([(1, "A" * 30, "P", "101", "V1", "Zone two", CREATED, None, None)],
                                "store_id bigint, store_name string, store_type string, province_code string, "
                                "salesperson string, zone_name string, created_at timestamp_ntz, "
                                "modified_at timestamp_ntz, retired_at timestamp_ntz")
    assert dims.sync_store_dimension(dim, stores, code_lists, T).first()["modified_at"] == T


def fact_tables(spark, sales_rows, fabric="77"):
    sales = spark.createDataFrame(sales_rows, "date_id date, store_id bigint, model_id bigint, units int, "
                                              "unit_price decimal(12,2), loaded_at timestamp_ntz")
    calendar = spark.createDataFrame([(dt.date(2004, 3, 1), 200403, 2004, 3, "Marzo"),
                                      (dt.date(2003, 3, 1), 200303, 2003, 3, "Marzo")],
                                     "date_id date, month_id int, year_num int, month_num int, month_name string")
    models = spark.createDataFrame([(5, "Coat", "S1", "ABR", fabric)],
                                   "model_id bigint, model_name string, season string, family_id string, "
                                   "fabric_id string")
    code_lists = spark.createDataFrame([
        ("family", "ABR", "Abrigos", None, None), ("fabric", "01", "Lana", None, None),
        ("country", "1", "North", None, None), ("province", "101", "P1", "1", None),
        ("zone", "Z1", "Zone one", None, None), ("zone", "Z2", "Zone two", None, None)], CODES)
    stores = spark.createDataFrame([(1, "A", "P", "101", "V", ["Z1", "Z2"])], STORES)
    return sales, calendar, models, code_lists, stores


def test_dangling_fabric_becomes_zero_and_null_price_adds_units_only(spark):
    day, load = dt.date(2004, 3, 1), dt.datetime(2004, 3, 2)
    tables = fact_tables(spark, [(day, 1, 5, 2, Decimal("10.00"), load), (day, 1, 5, 3, Decimal("5.00"), load),
                                 (day, 1, 5, 4, None, load), (day, 1, -1, 9, Decimal("1.00"), load)])
    rows = facts.sales_fact(*tables).collect()
    assert len(rows) == 1
    assert (rows[0]["fabric_id"], rows[0]["units"], rows[0]["revenue"]) == ("0", 9, Decimal("35.00"))


def test_grain_audit_fans_out_over_years_and_zones(spark):
    tables = fact_tables(spark, [(dt.date(2004, 3, 1), 1, 5, 1, Decimal("1.00"), dt.datetime(2004, 3, 2))],
                         fabric="01")
    rows = quality.sales_grain_counts(*tables).collect()
    assert sorted((r["month_id"], r["n_rows"]) for r in rows) == [(200303, 2), (200403, 2)]


def test_fact_diff_flags_changes(spark):
    keys = dict(month_id=200403, country_id="1", province_id="101", store_id=1, family_id="ABR", fabric_id="0",
                model_id=5)
    schema = "month_id int, country_id string, province_id string, store_id bigint, family_id string, " \
             "fabric_id string, model_id bigint, units bigint, revenue decimal(28,2)"
    stored = spark.createDataFrame([(*keys.values(), 5, Decimal("35.00"))], schema)
    fresh = spark.createDataFrame([(*keys.values(), 6, Decimal("45.00"))], schema)
    row = facts.sales_fact_diff(stored, fresh).first()
    assert (row["old_units"], row["new_units"], row["changed"]) == (5, 6, True)


def test_price_merge_keeps_twelve_rows_and_null_overwrites(spark):
    cols = ", ".join(f"{facts.price_column(t, c)} decimal(12,2)" for t in facts.TARIFFS for c in (1, 2, 3, 4))
    values = [Decimal("10.00")] * 12
    values[list(facts.TARIFFS).index("clearance") * 4 + 1] = None  # country 2, tariff 3
    models = spark.createDataFrame([(1, *values)], f"model_id bigint, {cols}")
    fresh = facts.unpivot_prices(models)
    assert fresh.count() == 12
    stored = spark.createDataFrame([(1, 2, 3, Decimal("9.99"))],
                                   "model_id bigint, country_id int, tariff_id int, price decimal(12,2)")
    merged = facts.merge_prices(stored, fresh)
    assert merged.count() == 12
    assert merged.where("country_id = 2 AND tariff_id = 3").first()["price"] is None


def test_summary_upsert_replaces_and_is_rerunnable(spark):
    schema = "month_id int, store_id bigint, family_id string, units bigint, revenue decimal(28,2)"
    fact = spark.createDataFrame([(200403, 1, "ABR", 2, Decimal("20.00")), (200403, 1, "ABR", 3, Decimal("15.00"))],
                                 "month_id int, store_id bigint, family_id string, units bigint, "
                                 "revenue decimal(28,2)")
    fresh = facts.summarize_fact(fact)
    stored = spark.createDataFrame([(200403, 1, "ABR", 1, Decimal("1.00"))], schema)
    once = facts.upsert_summary(stored, fresh)
    twice = facts.upsert_summary(once, fresh)
    assert [(r["units"], r["revenue"]) for r in once.collect()] == [(5, Decimal("35.00"))]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_legacy_shop_number_collides(spark):
    code_lists = spark.createDataFrame([
        ("pos_shop", "00010023", "Shop 23", "1", "F"), ("pos_shop", "00010123", "Shop 123", "1", "F"),
        ("pos_country", "1", "NORTIA              ", None, None)], CODES)
    heads = spark.createDataFrame([(23, 1, dt.date(2004, 1, 1), 1, None), (123, 2, dt.date(2004, 1, 1), 1, None),
                                   (123, 2, dt.date(2004, 1, 1), 1, None)],
                                  "store_no int, ticket_no bigint, op_date date, till_no int, "
                                  "total_amount decimal(12,2)")
    rows = quality.duplicate_tickets(heads, code_lists, "KARPIA").collect()
    assert [(r["store_no"], r["repeats"]) for r in rows] == [(23, 2)]


LINES = "store_no int, ticket_no bigint, op_date date, line_no int, model_code string, size_code string, " \
        "color_code string, units int, line_amount decimal(12,2)"
HEADS = "store_no int, ticket_no bigint, op_date date, till_no int, total_amount decimal(12,2)"
D = dt.date(2004, 1, 1)


def test_lines_per_ticket_counts_as_the_legacy_left_join(spark):
    heads = spark.createDataFrame([(1, t, D, 1, None) for t in (1, 2, 3, 4, 4)], HEADS)
    lines = spark.createDataFrame([(1, 2, D, 1, "m", "s", "c", 1, None)]
                                  + [(1, 3, D, i, "m", "s", "c", 1, None) for i in range(3)]
                                  + [(1, 4, D, i, "m", "s", "c", 1, None) for i in range(2)], LINES)
    rows = [tuple(r) for r in quality.lines_per_ticket(heads, lines).collect()]
    assert rows == [(1, 2), (3, 1), (4, 1)]


def test_item_catalog_trims_blank_parts_to_null(spark):
    variants = spark.createDataFrame([("03 ", "  ", "1", "A")], "code_1 string, code_2 string, size_code string, "
                                                                "color_code string")
    names = spark.createDataFrame([("03", "  ", "Coat")], "code_1 string, code_2 string, item_name string")
    row = facts.item_catalog(variants, names).first()
    assert (row["model_code"], row["item_name"]) == ("03", None)


def test_unknown_stores_and_empty_tickets_by_type(spark):
    code_lists = spark.createDataFrame([("pos_shop", "00010008", "S8", "1", "F"),
                                        ("pos_shop", "00010009", "S9", "1", "X"),
                                        ("pos_shop", "00010010", "S10", "1", "Z")], CODES)
    heads = spark.createDataFrame([(7, 1, D, 1, None), (7, 2, D, 1, None), (8, 3, D, 1, None),
                                   (9, 4, D, 1, None), (10, 5, D, 1, None)], HEADS)
    assert [r["store_no"] for r in quality.unknown_stores(heads, code_lists).collect()] == [7]
    lines = spark.createDataFrame([(7, 2, D, 1, "m", "s", "c", 1, None)], LINES)
    out = {(r["store_type"], r["type_label"]): r["n_tickets"]
           for r in quality.empty_tickets_by_type(heads, lines, code_lists).collect()}
    assert out == {(None, "Otros"): 1, ("F", "Franquicia"): 1, ("X", "Otros"): 1, ("Z", "Otros"): 1}


def test_placeholder_lines_are_always_reported(spark):
    catalog = spark.createDataFrame([("03000000", "1", "A", None), ("03000001", "1", "A", None)],
                                    "model_code string, size_code string, color_code string, item_name string")
    lines = spark.createDataFrame([(1, 1, D, 1, "03000000", "1", "A", 1, None),
                                   (1, 1, D, 2, "03999999", "1", "A", 1, None),
                                   (1, 1, D, 3, "03999999", "1", "A", 1, None),
                                   (1, 1, D, 4, "03000001", "1", "A", 1, None)], LINES)
    assert quality.unknown_items(lines, catalog).count() == 3
    assert quality.unknown_items(lines, catalog, skip_sentinel=True).count() == 2


CALLS = "run_id bigint, call_no bigint, call_kind string, called_at timestamp_ntz, step_ref bigint, " \
        "procedure_name string, params string, outcome string, n_ok bigint, n_failed bigint, n_warnings bigint"


def test_step_log_pairs_starts_and_ends(spark):
    calls = spark.createDataFrame([
        (1, 2, "end", dt.datetime(2005, 1, 2, 0, 1, 0), 0, None, None, None, None, None, None),
        (1, 0, "start", dt.datetime(2005, 1, 1, 23, 59, 30), None, None, None, None, None, None, None),
        (1, 1, "start", dt.datetime(2005, 1, 2, 0, 0, 0), None, "load", "x=1", None, None, None, None),
        (1, 3, "end", dt.datetime(2005, 1, 2, 0, 2, 0), 7, None, None, "Fin", 1, 0, 0)], CALLS)
    steps = {r["step_no"]: r for r in logs.step_log(calls).collect()}
    assert (steps[0]["duration_s"], steps[0]["outcome"], steps[0]["n_ok"], steps[0]["procedure_name"]) == \
        (90, "Fin", 0, "-")
    assert steps[1]["ended_at"] is None and steps[1]["outcome"] is None and steps[1]["params"] == "x=1"


def test_error_report_keeps_orphans_last(spark):
    run_log = spark.createDataFrame([(1, None, None, None, "p", 0), (2, None, None, None, "p", 1)],
                                    "log_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
                                    "duration_s bigint, procedure_name string, step_no int")
    errors = spark.createDataFrame([(1, "a"), (1, "b"), (9, "c")], "log_id bigint, error_text string")
    assert [r["log_id"] for r in logs.error_report(run_log, errors).collect()] == [1, 1, None]


def test_upsert_lets_a_null_overwrite(spark):
    target = spark.createDataFrame([(1, 5), (2, 6)], "k int, v int")
    src = spark.createDataFrame([(1, None), (3, 7)], "k int, v int")
    assert sorted(tuple(r) for r in upsert(target, src, ["k"]).collect()) == [(1, None), (2, 6), (3, 7)]

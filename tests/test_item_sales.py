"""Item sales, life cycles, orphans, profiles and quarantine on small tables. Codes and amounts are made up for the tests."""

import datetime as dt
import uuid

from support import data_dir, duckdb_rows, plan

from storeledger.operators import analytics, dealing, pos_sales, quality
from storeledger.operators.profile import column_profile
from storeledger.plans import ingest, tickets
from storeledger.plans.loads import LoadContext
from storeledger.sources.parts import PartedTable
from storeledger.sources.tables import SCHEMAS, Sources
from storeledger.sources.warehouse import Warehouse

DAY = dt.date(2024, 3, 5)


def table(spark, name, rows):
    """Rows of a raw table, given without their last columns, which stay NULL."""
    width = len(SCHEMAS[name])
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], SCHEMAS[name])


def test_repeated_lines_and_headers_count_once(spark):
    heads = table(spark, "pos_ticket_heads", [(7, 1, DAY, 1), (7, 1, DAY, 2), (7, 2, DAY, 1), (12345, 1, DAY, 1)])
    line = (7, 1, DAY, 1, "01000001", "M", None, 2)
    lines = table(spark, "pos_ticket_lines", [
        line, line, (7, 1, DAY, 2, "01000001", "M", None, -1), (7, 2, DAY, 1, "01000001", "M", None, None),
        (7, 9, DAY, 1, "01000001", "M", None, 50), (7, 2, DAY, 2, "01000001", "L", None, None), (12345, 1, DAY, 1, "x", "M", "1", 1)])
    shops = table(spark, "code_lists", [("pos_shop", "00010007", "Shop", "3", "F"), ("pos_shop", "00011234", "Other", "4", "D")])
    fact = pos_sales.pos_sales_fact(heads, lines, shops)
    got = {(r["store_no"], r["size_code"]): (r["country_code"], r["store_type"], r["n_tickets"], r["units"], r["amount"])
           for r in fact.collect()}
    assert got == {(7, "M"): ("3", "F", 2, 1, None), (7, "L"): ("3", "F", 1, None, None), (12345, "M"): (None, None, 1, 1, None)}
    assert [r["ticket_no"] for r in pos_sales.orphan_lines(heads, lines).collect()] == [9]
    curves = {(r["section"], r["size_code"]): (r["units"], r["share"]) for r in pos_sales.size_curves(fact).collect()}
    assert curves == {("01", "M"): (1, 1.0), ("01", "L"): (None, None), ("x", "M"): (1, 1.0)}


def test_lines_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1)
    heads = table(spark, "pos_ticket_heads", [(7, 1, DAY, 1)])
    lines = table(spark, "pos_ticket_lines", [(7, 1, DAY, n, "01000001", "M", None, 2) for n in range(30)])
    fact = pos_sales.pos_sales_fact(heads, lines, table(spark, "code_lists", []))
    assert plan(fact).count(", 30), REPARTITION_BY_NUM") == 2
    assert ", 30), REPARTITION_BY_NUM" in plan(pos_sales.orphan_lines(heads, lines))


def test_a_task_gets_a_bounded_number_of_rows(spark):
    assert 4_000_000 / dealing.tasks_for(spark.range(4_000_000)) <= 200_000


def test_rows_of_a_very_large_table_are_dealt_out_without_sorting_them_first(spark):
    assert dealing.tasks_for(spark.range(1_000_000_000)) <= 200


def test_lines_without_header_are_a_table_of_their_own(spark):
    ctx = LoadContext.for_session(spark, name=f"test-items/{uuid.uuid4().hex}")
    d = data_dir("sf0.001")
    tickets.load_pos_sales_fact(spark, d, ctx)
    src = Sources(spark, d)
    orphans = pos_sales.orphan_lines(src.pos_ticket_heads, src.pos_ticket_lines).count()
    assert orphans and ctx.warehouse.current("pos_lines_without_header").count() == orphans


def test_life_of_a_model_with_ties_and_returns(spark):
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)]
    calendar = table(spark, "calendar_days", [(d, d.year * 100 + d.month) for d in days[:4]])
    models = table(spark, "model_master", [(1, "A", None, "F"), (2, "B", None, "F"), (3, "C", None, "none")])
    lists = table(spark, "code_lists", [("family", "F"), ("province", "P", None, "1"), ("country", "1")])
    stores = table(spark, "store_master", [(1, "S", "N", "P"), (2, "T", "N", "unlisted")])
    sales = table(spark, "sale_rows", [
        (days[0], 1, 1, 4), (days[1], 1, 1, 1), (days[2], 1, 1, 3), (days[2], 1, 1, -9), (days[3], 1, 1, 2),
        (days[4], 1, 1, 99), (days[0], 2, 1, 99), (days[0], 1, 3, 5), (days[0], 1, 2, -1), (days[0], 1, 2, None)])
    lives = {r[0]: tuple(r)[1:] for r in analytics.model_lifecycle(sales, calendar, models, lists, stores).collect()}
    none = (0, None, None, None, None, None)
    # Half of ten is sold on the second day, nine tenths on the last; both months sold five.
    assert lives == {1: (10, days[0], days[1], days[3], days[3], 202401), 2: none, 3: none}


def test_orphans_count_under_each_missing_dimension(spark):
    fact = spark.createDataFrame([("A", 1, 5, None), ("B", 1, None, None), ("B", 2, 7, None)],
                                 "family_id string, model_id long, units long, revenue decimal(28,2)")
    keys = {"family": spark.createDataFrame([("A",), ("a",)], "family_id string"),
            "model": spark.createDataFrame([(2,)], "model_id long")}
    assert sorted(tuple(r) for r in quality.dimension_orphans(fact, keys).collect()) == [
        ("family", "B", 2, 7, None), ("model", "1", 2, 5, None)]


def test_profile_of_odd_columns(spark):
    df = spark.createDataFrame([(None, " é ", ["a", "b"]), (None, "", []), (None, None, ["b", "a"]), (None, "", None)],
                               "n int, `a text` string, l array<string>")
    assert [tuple(r) for r in column_profile(df, "t").collect()] == [
        ("t", "n", 4, 4, 0, None), ("t", "a text", 4, 1, 2, 3), ("t", "l", 4, 1, 3, None)]


def test_profile_is_close_to_exact_counts(spark):
    d = data_dir("sf0.01")
    for r in tickets.profile_raw_tables(spark, d).collect():
        c = f'"{r["column_name"]}"'
        exact = duckdb_rows(f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}) FROM {r['table_name']}", d)[1][0]
        assert (r["n_rows"], r["n_nulls"]) == exact[:2]
        assert abs(r["n_distinct"] - exact[2]) <= max(1, 0.1 * exact[2]), r


def test_quarantined_rows_are_a_table_of_their_own(spark):
    ctx = LoadContext.for_session(spark, name=f"test-ingest/{uuid.uuid4().hex}")
    d = data_dir("sf0.01")
    kept = ingest.ingest_sale_rows(spark, d, ctx)
    aside = ctx.warehouse.current("sale_rows_ingested_quarantine")
    assert {r[0] for r in aside.select("status").distinct().collect()} == {"null_units", "unknown_date"}
    assert ctx.warehouse.current("sale_rows_ingested").count() == kept.count()
    assert kept.count() + aside.count() == Sources(spark, d).sale_rows.count()


def test_lives_are_dealt_to_more_tasks_as_sales_grow(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1)
    sales = table(spark, "sale_rows", [(DAY, 1, n, 1) for n in range(30)])
    lives = analytics.model_lifecycle(sales, *[table(spark, name, []) for name in (
        "calendar_days", "model_master", "code_lists", "store_master")])
    assert plan(lives).count(", 30), REPARTITION_BY_NUM") == 2


def test_rows_of_new_parts_are_stored_as_they_came(spark):
    parts, merged = PartedTable(Warehouse.from_session(spark, f"test-parts/{uuid.uuid4().hex}"), "t", "p"), []

    def largest(rows):
        merged.append(sorted(tuple(r) for r in rows.collect()))
        return rows.groupBy("p").agg({"n": "max"}).toDF("p", "n")

    parts.change(spark.createDataFrame([(1, 1), (2, 1)], "p int, n long"), largest, 0)
    assert not merged
    parts.change(spark.createDataFrame([(2, 5), (3, 7)], "p int, n long"), largest, 1)
    assert merged == [[(2, 1), (2, 5)]]
    assert sorted(tuple(r) for r in parts.read().collect()) == [(1, 1), (2, 5), (3, 7)]


def test_a_repeated_change_is_made_once_and_other_parts_stay(spark):
    parts = PartedTable(Warehouse.from_session(spark, f"test-parts/{uuid.uuid4().hex}"), "t", "p")

    def total(rows):
        return rows.groupBy("p").agg({"n": "sum"}).toDF("p", "n")

    for change_id, rows in [(0, [(1, 1), (2, 1)]), (1, [(2, 5)]), (1, [(2, 5)]), (2, [])]:
        parts.change(spark.createDataFrame(rows, "p int, n long"), total, change_id)
    assert sorted(tuple(r) for r in parts.read().collect()) == [(1, 1), (2, 6)]
    paths = parts.warehouse.versions()
    assert paths["t/1"].split("/__part")[0] != paths["t/2"].split("/__part")[0]

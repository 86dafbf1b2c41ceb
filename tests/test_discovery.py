"""Undeclared keys, similar names, past versions and revenue classes on small tables. All names are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from support import plan

from storeledger.operators import analytics, history
from storeledger.operators.key_links import column_values, key_links
from storeledger.operators.name_match import similar_names


def test_links_need_a_key_and_nine_tenths_of_the_rows(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 4)]
    keys = spark.createDataFrame([(n, str(n), days[n % 3]) for n in range(1, 11)], "id bigint, code string, day date")
    rows = [(1 + n % 5, ["1", "2"] if n else None, 99 if n < 2 else 3, 0.5) for n in range(10)]
    users = spark.createDataFrame(rows, "key_id int, codes array<string>, rare int, amount double")
    values = column_values(keys, F.lit("keys")).unionByName(column_values(users, F.lit("users")))
    found = {(r["child_table"], r["child_column"], r["parent_column"]): (r["n_values"], r["n_unknown"], r["n_orphans"], r["parent_used"])
             for r in key_links(values).collect()}
    # Numbers never meet text, eight of ten known rows are too few, and ``day`` holds values twice.
    assert found == {("users", "key_id", "id"): (5, 0, 0, 0.5), ("users", "codes", "code"): (2, 0, 0, 0.2)}


def test_unknown_values_are_counted_by_row(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "code string")
    users = spark.createDataFrame([("a",)] * 18 + [("x",)] * 2 + [(None,)] * 30, "ref string")
    values = column_values(keys, F.lit("keys")).unionByName(column_values(users, F.lit("users")))
    assert [tuple(r)[4:] for r in key_links(values).collect()] == [(2, 1, 2, 0.5)]


def test_names_match_whatever_their_order_case_and_gaps(spark):
    left = spark.createDataFrame([("1", "Linen  SHIRT blue"), ("1", "other"), ("2", None), ("3", " "), ("4", "linen shirt")], "id string, name string")
    right = spark.createDataFrame([(7, "blue linen shirt shirt"), (8, "coat"), (9, "")], "id bigint, name string")
    assert [tuple(r) for r in similar_names(left, right).collect()] == [("1", 7, 1.0)]


def test_names_cut_into_pieces_are_not_sent_to_every_task(spark):
    names = spark.createDataFrame([("1", "linen shirt")], "id string, name string")
    assert "Broadcast" not in plan(similar_names(names, names))


def test_names_match_from_four_fifths_of_their_pieces(spark):
    # Each word of four letters has five pieces of its own, so 4 of 5 words less or more make exactly 0.8.
    words = ["abcd", "efgh", "ijkl", "mnop", "qrst"]
    left = spark.createDataFrame([("1", " ".join(words))], "id string, name string")
    right = spark.createDataFrame([(1, " ".join(words[:4])), (2, " ".join(words[:3])), (3, " ".join([*words[:4], "uvwx"]))], "id bigint, name string")
    assert [tuple(r) for r in similar_names(left, right).collect()] == [("1", 1, 0.8)]


def test_a_version_ends_when_the_row_changes_or_leaves(spark):
    states = [[(1, "a"), (2, None)], [(1, "b"), (2, None)], [(1, "b")], [(1, "a"), (2, None)]]
    snapshots = [(dt.date(2020, 1 + n, 1), spark.createDataFrame(rows, "id int, name string")) for n, rows in enumerate(states)]
    found = sorted((r["id"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["name"])
                   for r in history.versions(snapshots, "id", ["name"]).collect())
    assert found == [(1, 1, 2, "a"), (1, 2, 4, "b"), (1, 4, None, "a"), (2, 1, 3, None), (2, 4, None, None)]


def test_the_model_that_crosses_a_limit_is_in_the_better_class(spark):
    revenue = [(1, 80), (2, 15), (3, 5), (4, 0), (5, None), (6, -3)]
    fact = spark.createDataFrame([("1", m, r if r is None else Decimal(r)) for m, r in revenue],
                                 "country_id string, model_id bigint, revenue decimal(28,2)")
    got = {r["model_id"]: (r["sales_rank"], r["class"], r["cumulative_share"]) for r in analytics.abc_classes(fact).collect()}
    assert got == {1: (1, "A", 0.8), 2: (2, "B", 0.95), 3: (3, "C", 1.0), 4: (4, "C", None), 6: (5, "C", None), 5: (6, "C", None)}

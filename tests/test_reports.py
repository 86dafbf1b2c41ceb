"""Reports over the whole tables: return scores, store segments and kinds of errors."""

import datetime as dt
import re
import uuid

import pytest
from support import plan

from storeledger.operators import dealing
from storeledger.operators.facts import sales_fact
from storeledger.plans import ingest, nightly, reports
from storeledger.plans.loads import LoadContext
from storeledger.sources.tables import SCHEMAS, Sources


def test_returns_are_scored_after_an_observed_write(spark, sf001):
    ingest.ingest_sale_rows(spark, sf001)
    src = Sources(spark, sf001)
    rows = reports.return_propensity(src.sale_rows, src.calendar_days, src.model_master, src.code_lists, src.store_master,
                                     dt.date(2004, 10, 1), dt.date(2004, 12, 31), with_label=True).toPandas()
    assert rows["p_return"].between(0, 1).all()
    ranks, returned = rows["p_return"].rank(), rows["label"] == 1
    pairs = returned.sum() * (~returned).sum()
    assert (ranks[returned].sum() - returned.sum() * (returned.sum() + 1) / 2) / pairs > 0.58


def test_few_return_rates_go_to_all_rows(spark, sf001):
    src, bound = Sources(spark, sf001), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(bound)
    spark.conf.set(bound, "-1")
    try:
        scored = reports.return_propensity(src.sale_rows, src.calendar_days, src.model_master, src.code_lists, src.store_master,
                                           dt.date(2004, 10, 1), dt.date(2004, 12, 31))
        assert "BroadcastHashJoin [price_kind" in plan(scored)
    finally:
        spark.conf.set(bound, before)


def test_error_kinds_differ_after_a_long_common_start(spark):
    # Error texts made up for the test.
    texts = [(1, "cannot load " + "x" * 200 + " first"), (2, "cannot load " + "x" * 200 + " second")]
    assert reports.error_kinds(spark.createDataFrame(texts, SCHEMAS["run_errors"])).count() == 2


def test_segments_have_one_schema_for_any_number_of_stores(spark, sf001):
    src = Sources(spark, sf001)
    fact = sales_fact(src.sale_rows, src.calendar_days, src.model_master, src.code_lists, src.store_master)
    many, one = reports.segment_stores(fact), reports.segment_stores(fact.where("store_id = 1000"))
    assert many.schema == one.schema
    assert one.count() == 1 and many.select("segment").distinct().count() > 1


def test_store_shares_come_from_sums_made_once(spark, sf001):
    src = Sources(spark, sf001)
    fact = sales_fact(src.sale_rows, src.calendar_days, src.model_master, src.code_lists, src.store_master)
    assert plan(reports.store_mix(fact)).count("InMemoryTableScan") == 2


def test_a_failing_step_stops_the_load_and_leaves_its_whole_error(spark):
    message = "faulty list " + "y" * 300

    def fail(tables):
        raise ValueError(message)

    ctx = LoadContext.for_session(spark, name=f"failing-load/{uuid.uuid4().hex}")
    later = []
    with pytest.raises(ValueError):
        nightly.run_nightly(ctx, [nightly.NightlyStep("bad", "a", fail), nightly.NightlyStep("later", "b", later.append)])
    assert not later
    assert [tuple(r) for r in nightly.run_outcomes(ctx).collect()] == [(0, "bad", "Error", message)]


def ticket_lines(spark, baskets):
    """Lines of one ticket for each text of one-letter models; tickets and models are made up for the tests."""
    day = dt.date(2004, 1, 1)
    return spark.createDataFrame([(1, n, day, i, model, None, None, 1, None) for n, basket in enumerate(baskets)
                                  for i, model in enumerate(basket)], SCHEMAS["pos_ticket_lines"])


def test_item_sets_of_any_size(spark):
    lines = ticket_lines(spark, ["dcba"] * 5 + ["abc", "abb", "e"] + ["bd"] * 2)
    sets, n_baskets = reports.mine_item_sets(lines, max_size=4)
    assert n_baskets == 10
    assert {"".join(r["items"]): (r["size"], r["support"]) for r in sets.collect()} == {
        "a": (1, 7), "b": (1, 9), "c": (1, 6), "d": (1, 7), "ab": (2, 7), "ac": (2, 6), "ad": (2, 5), "bc": (2, 6), "bd": (2, 7),
        "cd": (2, 5), "abc": (3, 6), "abd": (3, 5), "acd": (3, 5), "bcd": (3, 5), "abcd": (4, 5)}


def test_baskets_are_dealt_to_more_tasks_as_lines_grow(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)
    assert "ticket_no, op_date, 20)" in re.sub(r"#\d+L?", "", plan(reports.mine_item_sets(ticket_lines(spark, ["ab"] * 20))[0]))


def test_pairs_are_counted_in_more_tasks_as_lines_grow(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)
    pairs = reports.mine_item_sets(ticket_lines(spark, ["ab"] * 20), max_size=2)[0]
    assert "hashpartitioning(items, 20), REPARTITION_BY_NUM" in re.sub(r"#\d+L?", "", plan(pairs))

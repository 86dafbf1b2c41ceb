"""Approximate counts, the stratified sample, the forecast and the return model,
each checked against an exact or brute-force computation or held-out data."""

import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storeledger.functions.expressions import year_month
from storeledger.operators import analytics, logs
from storeledger.plans import reports, runs, sales, tickets
from storeledger.sources.tables import Sources


def test_distinct_ticket_estimates_within_bounds(spark, sf001):
    est = tickets.approx_distinct_tickets(spark, sf001)
    heads = Sources(spark, sf001).pos_ticket_heads
    exact = heads.groupBy("store_no", year_month("op_date").alias("op_month")).agg(
        F.count_distinct("ticket_no", "op_date").alias("exact"))
    err = est.join(exact, ["store_no", "op_month"]).select(
        (F.abs(F.col("n_tickets") - F.col("exact")) / F.col("exact")).alias("e")).toPandas()["e"]
    assert len(err) == exact.count()
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_distinct_item_estimates_within_bounds(spark, sf001):
    est = tickets.approx_distinct_items_per_shop(spark, sf001)
    lines = Sources(spark, sf001).pos_ticket_lines
    exact = (lines.select("store_no", F.year("op_date").alias("op_year"), "model_code", "size_code", "color_code")
             .distinct().groupBy("store_no", "op_year").count())
    err = est.join(exact, ["store_no", "op_year"]).select(
        (F.abs(F.col("n_items") - F.col("count")) / F.col("count")).alias("e")).toPandas()["e"]
    assert len(err) == exact.count() and (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_duration_quantiles_within_rank_error(spark, sf001):
    q = runs.approx_step_duration_quantiles(spark, sf001).toPandas().set_index("procedure_name")
    steps = logs.step_log(Sources(spark, sf001).step_calls).where(F.col("ended_at").isNotNull()).toPandas()
    for proc, group in steps.groupby("procedure_name"):
        values = sorted(group["duration_s"])
        n = len(values)
        assert q.loc[proc, "n_steps"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q.loc[proc, col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_hitters(spark, sf001):
    got = {(r["month_id"], r["model_id"]): r["est_units"] for r in sales.approx_top_models(spark, sf001).collect()}
    fact = sales.sales_fact_of(spark, sf001)
    per = fact.groupBy("month_id", "model_id").agg(F.sum("units").alias("u")).toPandas()
    totals = per.groupby("month_id")["u"].sum()
    for _, r in per.iterrows():
        t = totals[r["month_id"]]
        if t > 0 and r["u"] >= 0.01 * t:
            assert abs(got[(r["month_id"], r["model_id"])] - r["u"]) <= 0.001 * t
        if t > 0 and r["u"] < 0.009 * t:
            assert (r["month_id"], r["model_id"]) not in got


def test_stratified_sample_takes_exactly_one_percent(spark, sf001):
    sample = sales.sale_rows_sample(spark, sf001)
    rows = Sources(spark, sf001).sale_rows
    sizes = rows.groupBy("store_id", year_month("date_id").alias("sample_month")).count()
    taken = sample.groupBy("store_id", "sample_month").agg(F.count(F.lit(1)).alias("taken"))
    check = sizes.join(taken, ["store_id", "sample_month"], "left").fillna(0, ["taken"])
    assert check.where(F.col("taken") != F.ceil(F.col("count") * 0.01)).count() == 0
    # Every sampled row exists in the input at least as often as it was sampled.
    cols = rows.columns
    s = sample.groupBy(*cols).agg(F.count(F.lit(1)).alias("s")).alias("s")
    n = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).alias("n")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    over = s.join(n, cond, "left").where(F.col("n").isNull() | (F.col("s") > F.col("n")))
    assert over.count() == 0


def test_stratified_sample_falls_back_for_short_strata(spark):
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), "id")
    out = analytics.stratified_sample(df, ["g"], 0.5, seed=1)
    counts = {r["__s0"]: r["count"] for r in out.groupBy("__s0").count().collect()}
    assert counts == {g: math.ceil(0.5 * n) for g, n in {0: 667, 1: 667, 2: 666}.items()}


def test_forecast_beats_or_matches_last_year(spark, sf001):
    out = reports.monthly_demand_forecast(spark, sf001).toPandas()
    fact = sales.sales_fact_of(spark, sf001)
    truth = (fact.groupBy("family_id", "country_id", "month_id").agg(F.sum("units").alias("u")).toPandas()
             .set_index(["family_id", "country_id", "month_id"])["u"])
    assert (out["units_forecast"] >= 0).all()
    assert set(out["month_id"]) == set(range(200407, 200413))
    err = naive = 0.0
    for _, r in out.iterrows():
        actual = truth.get((r["family_id"], r["country_id"], r["month_id"]), 0) or 0
        last = truth.get((r["family_id"], r["country_id"], r["month_id"] - 100), 0) or 0
        err += abs(r["units_forecast"] - actual)
        naive += abs(last - actual)
    assert err <= naive * 1.0001


def test_return_model_ranks_returns_on_later_rows(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = Sources(spark, d)
    scored = reports.return_propensity(src.sale_rows, src.calendar_days, src.model_master, src.code_lists,
                                       src.store_master, dt.date(2004, 10, 1), dt.date(2004, 12, 31),
                                       with_label=True)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    assert scored.where((F.col("p_return") < 0) | (F.col("p_return") > 1)).count() == 0

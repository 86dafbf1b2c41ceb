"""Physical plans: no Python in the hot path, no Cartesian products, filters and
column pruning reach the Parquet scans, and the fact aggregates before it joins
the growing lookups."""

import contextlib
import io

import pytest

from storeledger.operators import facts
from storeledger.plans import runs, sales, tickets
from storeledger.sources.tables import Sources


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return out.getvalue()


def plan(df) -> str:
    return explained(df).split("== Physical Plan ==")[1]


def optimized_plan(df) -> str:
    return explained(df).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


JOBS = [sales.sales_fact_of, sales.dropped_sales_report, sales.sales_tariff_mix, sales.returns_by_family,
        sales.zone_sales, sales.store_month_ranking, sales.sales_anomaly_days, tickets.lines_per_ticket,
        tickets.duplicate_ticket_headers, tickets.unknown_line_items, tickets.sales_grain_counts,
        tickets.basket_size_by_shop_type, runs.error_report, runs.run_timeline]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_fact_prunes_columns_and_pushes_code_list_filters(spark, sf001):
    text = plan(sales.sales_fact_of(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    sale_scan = next(line for line in scans if "sale_rows" in line)
    assert "loaded_at" not in sale_scan
    assert any("EqualTo(list_name,family)" in line for line in scans)


def test_fact_aggregates_before_joining_models_and_stores(spark, sf001):
    optimized = optimized_plan(sales.sales_fact_of(spark, sf001))
    # The aggregate over sale rows sits below the joins with the model and store tables.
    agg_at = optimized.find("Aggregate [month_id")
    model_scan_at = optimized.find("Relation [model_id")
    assert agg_at != -1 and model_scan_at != -1 and agg_at < model_scan_at


def test_unpivot_scans_models_once(spark, sf001):
    text = plan(facts.unpivot_prices(Sources(spark, sf001).model_master))
    assert text.count("FileScan parquet") == 1

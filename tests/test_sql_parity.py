"""Every job with a SQL statement of its result matches it, on the test tables and
on the odd copy (nulls, repeated rows, repeated keys)."""

import pytest
from support import assert_same

from storeledger.plans import discovery, ingest, reports, runs, sales, tickets
from storeledger.streaming import jobs as streams

CASES = {
    "load_pos_sales_fact": (tickets.load_pos_sales_fact, tickets.LOAD_POS_SALES_FACT_SQL),
    "size_curves": (tickets.size_curves, tickets.SIZE_CURVES_SQL),
    "fact_dimension_orphans": (sales.fact_dimension_orphans, sales.FACT_DIMENSION_ORPHANS_SQL),
    "model_sales_lifecycle": (sales.model_sales_lifecycle, sales.MODEL_SALES_LIFECYCLE_SQL),
    "load_sales_fact": (sales.load_sales_fact, sales.LOAD_SALES_FACT_SQL),
    "abc_models": (sales.abc_models, sales.ABC_MODELS_SQL),
    "match_items_to_models": (discovery.match_items_to_models, discovery.MATCH_ITEMS_TO_MODELS_SQL),
    "dropped_sales_report": (sales.dropped_sales_report, sales.DROPPED_SALES_REPORT_SQL),
    "sales_load_outcome_counts": (sales.sales_load_outcome_counts, sales.SALES_LOAD_OUTCOME_COUNTS_SQL),
    "sales_by_month_country": (sales.sales_by_month_country, sales.SALES_BY_MONTH_COUNTRY_SQL),
    "store_month_ranking": (sales.store_month_ranking, sales.STORE_MONTH_RANKING_SQL),
    "top_models_by_units": (sales.top_models_by_units, sales.TOP_MODELS_BY_UNITS_SQL),
    "unpivot_model_prices": (sales.unpivot_model_prices, sales.UNPIVOT_MODEL_PRICES_SQL),
    "price_list_by_country": (sales.price_list_by_country, sales.PRICE_LIST_BY_COUNTRY_SQL),
    "sales_tariff_mix": (sales.sales_tariff_mix, sales.SALES_TARIFF_MIX_SQL),
    "returns_by_family": (sales.returns_by_family, sales.RETURNS_BY_FAMILY_SQL),
    "zone_sales": (sales.zone_sales, sales.ZONE_SALES_SQL),
    "year_over_year_model_sales": (sales.year_over_year_model_sales, sales.YEAR_OVER_YEAR_MODEL_SALES_SQL),
    "sales_anomaly_days": (sales.sales_anomaly_days, sales.SALES_ANOMALY_DAYS_SQL),
    "build_item_catalog": (tickets.build_item_catalog, tickets.BUILD_ITEM_CATALOG_SQL),
    "duplicate_ticket_headers": (tickets.duplicate_ticket_headers, tickets.DUPLICATE_TICKET_HEADERS_SQL),
    "lines_per_ticket": (tickets.lines_per_ticket, tickets.LINES_PER_TICKET_SQL),
    "unknown_ticket_stores": (tickets.unknown_ticket_stores, tickets.UNKNOWN_TICKET_STORES_SQL),
    "empty_tickets_by_type": (tickets.empty_tickets_by_type, tickets.EMPTY_TICKETS_BY_TYPE_SQL),
    "unknown_line_items": (tickets.unknown_line_items, tickets.UNKNOWN_LINE_ITEMS_SQL),
    "ticket_total_mismatch": (tickets.ticket_total_mismatch, tickets.TICKET_TOTAL_MISMATCH_SQL),
    "basket_size_by_shop_type": (tickets.basket_size_by_shop_type, tickets.BASKET_SIZE_BY_SHOP_TYPE_SQL),
    "catalog_coverage_by_shop": (tickets.catalog_coverage_by_shop, tickets.CATALOG_COVERAGE_BY_SHOP_SQL),
    "single_zone_stores": (tickets.single_zone_stores, tickets.SINGLE_ZONE_STORES_SQL),
    "sales_grain_counts": (tickets.sales_grain_counts, tickets.SALES_GRAIN_COUNTS_SQL),
    "model_orphan_keys": (tickets.model_orphan_keys, tickets.MODEL_ORPHAN_KEYS_SQL),
    "column_pattern_search": (tickets.column_pattern_search, tickets.COLUMN_PATTERN_SEARCH_SQL),
    "build_step_log": (runs.build_step_log, runs.BUILD_STEP_LOG_SQL),
    "unfinished_steps": (runs.unfinished_steps, runs.UNFINISHED_STEPS_SQL),
    "step_duration_by_procedure": (runs.step_duration_by_procedure, runs.STEP_DURATION_BY_PROCEDURE_SQL),
    "run_timeline": (runs.run_timeline, runs.RUN_TIMELINE_SQL),
    "error_report": (runs.error_report, runs.ERROR_REPORT_SQL),
    "error_counts_by_code": (runs.error_counts_by_code, runs.ERROR_COUNTS_BY_CODE_SQL),
    "constraint_violations": (runs.constraint_violations, runs.CONSTRAINT_VIOLATIONS_SQL),
    "ingest_sale_rows": (ingest.ingest_sale_rows, ingest.INGEST_SALE_ROWS_SQL),
    "ingest_pos_tickets": (ingest.ingest_pos_tickets, ingest.INGEST_POS_TICKETS_SQL),
    "ingest_step_calls": (ingest.ingest_step_calls, ingest.INGEST_STEP_CALLS_SQL),
    "frequent_item_pairs": (reports.frequent_item_pairs, reports.FREQUENT_ITEM_PAIRS_SQL),
    "frequent_item_sets": (reports.frequent_item_sets, reports.FREQUENT_ITEM_SETS_SQL),
    "stream_sales_fact": (streams.stream_sales_fact, sales.LOAD_SALES_FACT_SQL),
    "stream_step_log": (streams.stream_step_log, runs.BUILD_STEP_LOG_SQL),
    "stream_duplicate_tickets": (streams.stream_duplicate_tickets, streams.STREAM_DUPLICATE_TICKETS_SQL),
    "stream_store_day_revenue": (streams.stream_store_day_revenue, streams.STREAM_STORE_DAY_REVENUE_SQL),
    "stream_late_sales": (streams.stream_late_sales, streams.STREAM_LATE_SALES_SQL),
    "stream_lines_per_ticket": (streams.stream_lines_per_ticket, tickets.LINES_PER_TICKET_SQL),
    "stream_unknown_items": (streams.stream_unknown_items, streams.STREAM_UNKNOWN_ITEMS_SQL),
    "stream_error_alerts": (streams.stream_error_alerts, runs.ERROR_REPORT_SQL),
    "stream_distinct_sale_rows": (streams.stream_distinct_sale_rows, streams.STREAM_DISTINCT_SALE_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sql, sf001)


ODD_CASES = ["abc_models", "match_items_to_models",
             "load_pos_sales_fact", "size_curves", "fact_dimension_orphans", "model_sales_lifecycle",
             "load_sales_fact", "dropped_sales_report", "sales_load_outcome_counts", "lines_per_ticket",
             "duplicate_ticket_headers", "ticket_total_mismatch", "build_step_log", "error_report",
             "constraint_violations", "build_item_catalog", "unknown_line_items", "sales_grain_counts",
             "stream_distinct_sale_rows", "stream_lines_per_ticket"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)

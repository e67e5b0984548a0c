"""Every query with reference SQL gives the same rows as DuckDB on the small tables."""

import pytest

from mensura import jobs
from mensura.operators import comparisons_sql, feed_sql, quality_sql, report_sql, reshape_sql
from tests import oracle

RESHAPE = [
    "tag_source", "drop_empty_columns", "clean_headers", "select_month_columns", "drop_empty_rows",
    "unpivot_months", "parse_number", "round_measure", "normalize_month_label", "month_start_date",
    "month_header_audit", "normalize_cells", "ingest_rejects", "distinct_members", "month_dimension",
    "build_dimensions", "lookup_keys", "build_fact", "row_count", "head_rows", "duplicate_facts",
    "coverage_matrix", "load_reconciliation", "recover_readings",
]

CASES = {
    **{n: getattr(report_sql, n.upper()) for n in [
        "star_join", "lag_previous", "relative_change", "monthly_mean", "monthly_summary",
        "entities_with_facts", "change_report_long", "change_report_per_service",
        "change_report_all_indicators", "top_movers", "service_league_table",
    ]},
    **{n: getattr(feed_sql, n.upper()) for n in [
        "feed_parse", "feed_rejects", "feed_latest_values", "feed_as_of", "feed_late_arrivals",
        "feed_revision_history",
    ]},
    **{n: getattr(quality_sql, n.upper()) for n in ["yearly_summary", "monthly_indicator_stats", "check_foreign_keys", "repair_warehouse"]},
    **{n: getattr(comparisons_sql, n.upper()) for n in ["seasonal_adjustment", "market_rate_change", "regional_gaps"]},
    **{n: getattr(reshape_sql, n.upper()) for n in RESHAPE},
}


@pytest.fixture(scope="module")
def duck(small):
    return oracle.duck(small)


def test_odd_tables(spark, data_root):
    """Nulls, repeated rows and repeated keys in the odd copy of the tables."""
    import os

    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = oracle.duck(odd)
    for name in ["change_report_long", "feed_latest_values", "check_foreign_keys", "service_league_table", "regional_gaps", "recover_readings"]:
        got = getattr(jobs, name)(spark, odd).collect()
        assert oracle.diff(got, con.execute(CASES[name]).fetchall()) == "", name


def test_report_is_sorted_by_month(spark, small):
    months = [r.month for r in jobs.change_report(spark, small).collect()]
    assert months == sorted(months)

"""Plan checks: the headline jobs stay JVM-side, join on keys and prune columns."""

import datetime as dt
import glob

import pytest

from mensura import jobs
from mensura.operators import reshape, star
from mensura.plans import warehouse as W
from mensura.sources import tables as T

JVM_ONLY = [
    "normalize_cells", "ingest_rejects", "build_dimensions", "lookup_keys", "star_join",
    "change_report_long", "change_report_all_indicators", "monthly_summary", "top_movers",
    "check_constraints", "check_foreign_keys", "fact_diff", "feed_parse", "feed_latest_values",
    "feed_revision_history", "approx_entities_per_month", "calendar_gaps", "value_outliers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_fact_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.entities_with_facts(spark, small))
    scan = [line for line in plan.split("\n") if "wh_fact.parquet" in line][0]
    assert "ReadSchema: struct<entity_id:bigint>" in scan


def test_long_rows_are_facts_plus_missing_values(spark, small):
    rows = jobs.load_reconciliation(spark, small).collect()
    assert rows and all(r.n_long == r.n_facts + r.n_missing_value for r in rows)


def test_no_join_takes_cells_one_by_one(spark, small):
    """Whole sheets' columns and listings join rows; joining them to cells would shuffle every cell again."""
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        norm = reshape.normalize(T.read_table(spark, small, T.SHEET_CELLS), T.read_table(spark, small, T.FILE_MANIFEST))
        plan = _plan(norm.long)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    joins = [line.split("], ")[0] for line in plan.split("\n") if "SortMergeJoin" in line]
    assert joins and not any("col_idx" in line for line in joins)


def test_messages_are_parsed_once(spark, small):
    filters = [line for line in _plan(jobs.feed_parse(spark, small)).split("\n") if "Filter" in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_refresh_publishes_the_view_without_planning_a_read_of_it(spark, small, workdir, monkeypatch):
    wh = W.Warehouse(spark, workdir + "/wh")
    wh.replace(T.read_star(spark, small))
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "table", None)
        view = W.write_report_view(wh)
    assert spark.table(view).columns == jobs.change_report(spark, small).columns


@pytest.mark.parametrize("name, table", [("revision_risk_model", "indicator_feed"), ("missing_value_imputation", "sheet_cells")])
def test_models_score_the_rows_they_were_fitted_on(spark, small, name, table):
    """The input is read before fitting, and not again for the result."""
    assert f"{table}.parquet" not in _plan(getattr(jobs, name)(spark, small))


def _steps_where_read(plan: str, table: str) -> str:
    """The steps between the first scan of a table and the shuffle that follows it."""
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if table in line and "Scan" in line)
    shuffle = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    return "\n".join(lines[shuffle + 1:scan])


@pytest.mark.parametrize("name, table", [("head_rows", "sheet_cells"), ("feed_parse", "indicator_feed")])
def test_rows_are_not_sorted_where_they_are_read(spark, small, name, table):
    """A task that reads a compact file holds very many rows."""
    steps = _steps_where_read(_plan(getattr(jobs, name)(spark, small)), f"{table}.parquet")
    assert "Aggregate" not in steps and "Sort" not in steps


def test_long_sheets_keep_the_rows_of_every_block(spark):
    header = [("p", 0, 8, col, "string", text, None, None) for col, text in enumerate(["G", "V", "2020-01"])]
    places = [9, reshape.BLOCK_ROWS - 1, reshape.BLOCK_ROWS, 3 * reshape.BLOCK_ROWS + 5]
    data = [("p", 0, row, col, "string", text, None, None) for row in places for col, text in enumerate(["A", "I", str(row)])]
    cells = spark.createDataFrame(
        header + data, "path string, sheet_idx int, row_idx int, col_idx int, cell_type string, text string, "
        "number double, date_value timestamp",
    )
    manifest = spark.createDataFrame([(1, "p", "SCM", 2020)], "file_ord bigint, path string, service string, year int")
    rows = reshape.normalize_cells(cells, manifest).collect()
    assert sorted((r.row_idx, r.value) for r in rows) == [(row, float(row)) for row in places]


def test_members_are_grouped_without_sorting_every_row(spark, monkeypatch):
    plans, rank = [], star.global_rank
    monkeypatch.setattr(star, "global_rank", lambda df, *rest: plans.append(_plan(df)) or rank(df, *rest))
    long = spark.createDataFrame(
        [(2, "q", 1, 3, "A", "I", "SCM", dt.date(2020, 1, 1), 1.0), (1, "p", 9, 3, "B", "I", "SCM", dt.date(2020, 1, 1), 1.0),
         (1, "p", 2, 4, "A", "I", "SCM", dt.date(2020, 2, 1), 1.0)], reshape.LONG_SCHEMA,
    )
    members = star.distinct_members(long).filter("dimension = 'entity'").orderBy("seen_order").collect()
    assert [(r.member, r.first_file_ord, r.first_col_idx, r.first_row_idx) for r in members] == [("B", 1, 3, 9), ("A", 1, 4, 2)]
    assert "SortAggregate" not in plans[0][plans[0].rindex("Exchange"):]


def test_duplicates_are_counted_with_one_shuffle_of_single_rows(spark, small):
    plan = _plan(jobs.duplicate_facts(spark, small))
    assert "Expand" not in plan and "Exchange" not in plan[:plan.index("Window")]


def test_both_medians_of_outliers_share_one_shuffle(spark, small):
    plan = _plan(jobs.value_outliers(spark, small))
    assert "Exchange" not in plan[:plan.rindex("Window", 0, plan.index("ShuffledHashJoin"))]


def test_facts_are_dealt_out_before_they_are_written_by_indicator(spark, workdir):
    wh = W.Warehouse(spark, workdir + "/wh")
    facts = spark.range(0, 200, 1, 8).selectExpr("id AS entity_id", "id % 2 AS indicator_id", "1L AS service_id", "1L AS month_id", "1D AS value")
    folder = wh.write("fact", facts)
    assert len(glob.glob(f"{wh.root}/{folder}/*/*.parquet")) == 2


def test_no_task_gathers_more_cells_than_it_can_sort(spark, small, monkeypatch):
    cells, manifest = T.read_table(spark, small, T.SHEET_CELLS), T.read_table(spark, small, T.FILE_MANIFEST)
    expected = reshape.normalize_cells(cells, manifest)
    monkeypatch.setattr(reshape, "PART_CELLS", cells.count() // 20)
    norm = reshape.normalize(cells, manifest)
    assert norm.layout.kept_rows.rdd.getNumPartitions() >= 20
    assert norm.long.exceptAll(expected).isEmpty() and expected.exceptAll(norm.long).isEmpty()

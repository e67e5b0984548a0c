"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds one `<table>.parquet` per input table. Jobs that write
tables do so under a fresh folder inside the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mensura.operators import comparisons, feed, models, quality, reshape, report, star
from mensura.plans import export, repair, workbooks
from mensura.plans import warehouse as W
from mensura.session import scratch_folder, stored
from mensura.sources import ods
from mensura.sources import tables as T
from mensura.streaming import feed_stream as FS
from mensura.streaming import landing as LS


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.SHEET_CELLS)


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.FILE_MANIFEST)


def _long(spark: SparkSession, root: str) -> DataFrame:
    return reshape.normalize_cells(_cells(spark, root), _manifest(spark, root))


def _existing_dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    s = T.read_star(spark, root)
    return {k: s[k] for k in ("entity", "indicator", "service", "month")}


# --- reshaping -------------------------------------------------------------

def tag_source(spark: SparkSession, root: str) -> DataFrame:
    return reshape.tag_source(_cells(spark, root), _manifest(spark, root))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return reshape.drop_empty_columns(_cells(spark, root))


def clean_headers(spark: SparkSession, root: str) -> DataFrame:
    return reshape.clean_headers(_cells(spark, root))


def select_month_columns(spark: SparkSession, root: str) -> DataFrame:
    return reshape.select_month_columns(_cells(spark, root))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    return reshape.drop_empty_rows(_cells(spark, root))


def unpivot_months(spark: SparkSession, root: str) -> DataFrame:
    return reshape.unpivot_months(_cells(spark, root))


def parse_number(spark: SparkSession, root: str) -> DataFrame:
    return reshape.parse_number(_cells(spark, root))


def round_measure(spark: SparkSession, root: str) -> DataFrame:
    return reshape.round_measure(_cells(spark, root))


def normalize_month_label(spark: SparkSession, root: str) -> DataFrame:
    return reshape.normalize_month_label(_cells(spark, root))


def month_start_date(spark: SparkSession, root: str) -> DataFrame:
    return reshape.month_start_date(_cells(spark, root))


def month_header_audit(spark: SparkSession, root: str) -> DataFrame:
    return reshape.month_header_audit(_cells(spark, root))


def normalize_cells(spark: SparkSession, root: str) -> DataFrame:
    """Write the long table and its rejects; returns the long table."""
    norm = reshape.normalize(_cells(spark, root), _manifest(spark, root), both=True)
    stored(norm.rejects, "rejects")
    return stored(norm.long, "long")


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return reshape.ingest_rejects(_cells(spark, root), _manifest(spark, root))


def recover_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write the long table with the readings that normalizing loses or misscales; returns it."""
    return stored(reshape.recover_readings(_cells(spark, root), _manifest(spark, root)), "recovered")


# --- star schema -------------------------------------------------------------

def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    return star.distinct_members(_long(spark, root))


def month_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star.month_dimension(_long(spark, root))


def build_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return star.build_dimensions(_long(spark, root))


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return star.lookup_keys(_long(spark, root), _existing_dims(spark, root))


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the long rows that cannot become facts, with their reasons; returns the facts."""
    keyed = stored(star.lookup_keys(_long(spark, root), _existing_dims(spark, root)), "keyed")
    facts, rejects = star.split_facts(keyed)
    stored(rejects, "fact_rejects")
    return facts


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return star.surrogate_keys(T.read_table(spark, root, T.WH_ENTITY), _long(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return star.star_join(T.read_star(spark, root))


# --- report -------------------------------------------------------------------

def lag_previous(spark: SparkSession, root: str) -> DataFrame:
    return report.lag_previous(T.read_star(spark, root))


def relative_change(spark: SparkSession, root: str) -> DataFrame:
    return report.relative_change(T.read_star(spark, root))


def monthly_mean(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_mean(T.read_star(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_summary(T.read_star(spark, root))


def entities_with_facts(spark: SparkSession, root: str) -> DataFrame:
    return report.entities_with_facts(T.read_star(spark, root))


def change_report_long(spark: SparkSession, root: str) -> DataFrame:
    return report.change_report_long(T.read_star(spark, root))


def change_report(spark: SparkSession, root: str) -> DataFrame:
    return report.change_report(T.read_star(spark, root))


def change_report_per_service(spark: SparkSession, root: str) -> DataFrame:
    return report.change_report_long(T.read_star(spark, root), per_service=True)


def change_report_all_indicators(spark: SparkSession, root: str) -> DataFrame:
    return report.change_report_all_indicators(T.read_star(spark, root))


def service_league_table(spark: SparkSession, root: str) -> DataFrame:
    return report.service_league_table(T.read_star(spark, root))


def report_lineage(spark: SparkSession, root: str) -> DataFrame:
    return report.report_lineage(_long(spark, root))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    return report.report_history(feed.feed_parse(_feed(spark, root)))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    return report.top_movers(T.read_star(spark, root))


def chain_index(spark: SparkSession, root: str) -> DataFrame:
    return report.chain_index(T.read_star(spark, root))


def approx_change_median(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_change_median(T.read_star(spark, root))


# --- comparisons ---------------------------------------------------------------

def seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.seasonal_adjustment(T.read_star(spark, root))


def market_rate_change(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.market_rate_change(T.read_star(spark, root))


def regional_gaps(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.regional_gaps(_long(spark, root))


# --- audits and profiles -------------------------------------------------------

def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(T.read_star(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(T.read_star(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_columns(_long(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_count(_long(spark, root))


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.head_rows(_long(spark, root))


def tail_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.tail_rows(_long(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    cells, manifest = _cells(spark, root), _manifest(spark, root)
    norm = reshape.normalize(cells, manifest, both=True)
    return quality.load_reconciliation(norm.long, norm.rejects, reshape.tag_source(cells, manifest))


def duplicate_facts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_facts(_long(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.name_variants(_long(spark, root))


def dimension_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_drift(_long(spark, root), _existing_dims(spark, root))


def fact_diff(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_diff(T.read_star(spark, root), _long(spark, root))


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    return quality.coverage_matrix(_long(spark, root))


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_gaps(_long(spark, root))


def value_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_outliers(_long(spark, root))


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.yearly_summary(T.read_star(spark, root))


def monthly_indicator_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.monthly_indicator_stats(T.read_star(spark, root))


# --- the feed ----------------------------------------------------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.INDICATOR_FEED)


def feed_parse(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_parse(_feed(spark, root))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_rejects(_feed(spark, root))


def feed_latest_values(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_latest_values(_feed(spark, root))


def feed_as_of(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_as_of(_feed(spark, root))


def feed_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_late_arrivals(_feed(spark, root))


def feed_revision_history(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_revision_history(_feed(spark, root))


def approx_entities_per_month(spark: SparkSession, root: str) -> DataFrame:
    return feed.approx_entities_per_month(_feed(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return feed.approx_value_quantiles(_feed(spark, root))


# --- landed workbooks ------------------------------------------------------------

def _landed(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.LANDED_FILES)


def payload_screen(spark: SparkSession, root: str) -> DataFrame:
    return ods.payload_screen(_landed(spark, root))


def ods_scan(spark: SparkSession, root: str) -> DataFrame:
    return ods.ods_scan(_landed(spark, root))


def scan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ods.scan_quarantine(_manifest(spark, root), _landed(spark, root), _cells(spark, root))


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.source_manifest(_manifest(spark, root), _landed(spark, root), _cells(spark, root))


def normalize_workbooks(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "normalize_workbooks")
    return workbooks.ingest_workbooks(
        spark, _landed(spark, root), _manifest(spark, root), out, held=_cells(spark, root)
    ).long


def preview_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.preview_workbooks(_landed(spark, root), _manifest(spark, root))


def ods_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.ods_scan_typed(_landed(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    cell_rejects = reshape.ingest_rejects(_cells(spark, root), _manifest(spark, root))
    quarantine = ods.scan_quarantine(_manifest(spark, root), _landed(spark, root), _cells(spark, root))
    return quality.reject_summary(cell_rejects, quarantine)


def coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    manifest = _manifest(spark, root)
    long, quarantine = workbooks.delivered(_landed(spark, root), manifest, _cells(spark, root))
    return quality.coverage_by_state(reshape.listing_by_path(manifest), quarantine, long)


def duplicate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    manifest = _manifest(spark, root)
    long, _ = workbooks.delivered(_landed(spark, root), manifest, _cells(spark, root))
    return quality.duplicate_workbooks(reshape.listing_by_path(manifest), long)


# --- warehouse loads ----------------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, purpose: str) -> W.Warehouse:
    return W.Warehouse(spark, scratch_folder(spark, purpose))


def _snapshot_warehouse(spark: SparkSession, root: str, purpose: str) -> W.Warehouse:
    """A scratch warehouse seeded with a copy of the snapshot tables in `root`."""
    wh = _fresh_warehouse(spark, purpose)
    wh.replace(T.read_star(spark, root))
    return wh


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "load_warehouse")
    facts, _ = W.load_warehouse(wh, _long(spark, root))
    return facts


def reload_warehouse(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "reload_warehouse")
    return W.reload_warehouse(wh, _long(spark, root))


def merge_name_variants(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "merge_name_variants")
    W.reload_warehouse(wh, _long(spark, root))
    return W.merge_name_variants(wh)


def repair_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_warehouse(_snapshot_warehouse(spark, root, "repair_warehouse"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "full_refresh")
    norm = reshape.normalize(_cells(spark, root), _manifest(spark, root), both=True)
    return W.full_refresh(wh, norm)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "incremental_refresh")
    norm = reshape.normalize(_cells(spark, root), _manifest(spark, root), both=True)
    return W.incremental_refresh(wh, norm)


def publish_report_view(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "publish_report_view")
    return W.publish_report_view(wh)


def replay_loads(spark: SparkSession, root: str) -> DataFrame:
    manifest = _manifest(spark, root)
    return W.replay_loads(
        _long(spark, root), W.first_listing_dates(manifest), T.read_table(spark, root, T.WH_ENTITY)
    )


def feed_upsert_facts(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "feed_upsert_facts")
    return W.merge_feed(wh, _feed(spark, root))


def export_star_to_database(spark: SparkSession, root: str, url: str = "", **properties: str) -> DataFrame:
    """Export the warehouse to the database at a JDBC url, with connection properties such as user and driver.

    Without a url, a local session writes to a new embedded Derby database.
    """
    if not url:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("name the database: an embedded one is not shared between executors")
        url = f"jdbc:derby:{scratch_folder(spark, 'export_star_to_database')}/db;create=true"
        properties = {"driver": export.DERBY_DRIVER}
    return export.export_star(T.read_star(spark, root), url, properties)


# --- streams -----------------------------------------------------------------------

def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = scratch_folder(spark, purpose)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def feed_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "feed_stream_dedup")
    stream = FS.read_feed_stream(spark, T.table_path(root, T.INDICATOR_FEED))
    return FS.stream_dedup(spark, stream, out, ckpt)


def feed_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "feed_daily_arrivals")
    stream = FS.read_feed_stream(spark, T.table_path(root, T.INDICATOR_FEED))
    return FS.stream_daily_arrivals(spark, stream, out, ckpt)


def feed_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "feed_stream_upsert")
    out, ckpt = _stream_folders(spark, "feed_stream_upsert")
    stream = FS.read_feed_stream(spark, T.table_path(root, T.INDICATOR_FEED))
    return FS.stream_upsert(spark, stream, wh, out, ckpt)


def feed_stream_change_report(spark: SparkSession, root: str) -> DataFrame:
    wh = _snapshot_warehouse(spark, root, "feed_stream_change_report")
    out, ckpt = _stream_folders(spark, "feed_stream_change_report")
    stream = FS.read_feed_stream(spark, T.table_path(root, T.INDICATOR_FEED))
    return FS.stream_change_report(spark, stream, wh, out, ckpt)


def workbook_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "workbook_landing_stream")
    stream = LS.read_landed_stream(spark, T.table_path(root, T.LANDED_FILES))
    return LS.stream_workbooks(spark, stream, _manifest(spark, root), out, ckpt)


# --- learned estimates -------------------------------------------------------------

def forecast_next_month(spark: SparkSession, root: str) -> DataFrame:
    return models.forecast_next_month(T.read_star(spark, root))


def revision_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.revision_risk_model(_feed(spark, root))


def missing_value_imputation(spark: SparkSession, root: str) -> DataFrame:
    return models.missing_value_imputation(_long(spark, root))

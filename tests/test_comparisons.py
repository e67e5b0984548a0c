"""Seasonal adjustment, market changes, regional gaps and recovered readings on small cases with known answers."""

import datetime as dt
import random

import pytest

from mensura import FLAGSHIP_INDICATOR
from mensura.operators import comparisons, report, reshape
from mensura.operators.comparisons import VOLUME_INDICATOR
from mensura.operators.reshape import LONG_SCHEMA


def _star(spark, rows):
    """Star tables of (entity, indicator, month, value) readings of one service."""
    entities, indicators = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    months = sorted({r[2] for r in rows})
    return {
        "entity": spark.createDataFrame(list(enumerate(entities)), "entity_id bigint, entity string"),
        "indicator": spark.createDataFrame(list(enumerate(indicators)), "indicator_id bigint, indicator string"),
        "service": spark.createDataFrame([(1, "SCM")], "service_id bigint, service string"),
        "month": spark.createDataFrame([(i, m, m.year, m.month) for i, m in enumerate(months)],
                                       "month_id bigint, month date, year int, month_num int"),
        "fact": spark.createDataFrame(
            [(entities.index(e), indicators.index(i), 1, months.index(m), v) for e, i, m, v in rows],
            "entity_id bigint, indicator_id bigint, service_id bigint, month_id bigint, value double"),
    }


def _month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def test_seasonal_adjustment_finds_a_known_pattern(spark):
    pattern = [6.0, -6.0, 3.0, -3.0, 0.0, 0.0, 2.0, -2.0, 1.0, -1.0, 4.0, -4.0]
    steady = [("A", "I", _month(i), 100.0 + 2 * i + pattern[i % 12]) for i in range(36)]
    short = [("B", "I", _month(i), 5.0) for i in range(23)]  # has a trend in 11 months of the year only
    got = comparisons.seasonal_adjustment(_star(spark, steady + short + steady[:5])).orderBy("month").collect()
    assert [(r.entity, r.month) for r in got] == [("A", _month(i)) for i in range(36)]
    for i, r in enumerate(got):
        assert r.seasonal == pytest.approx(pattern[i % 12], abs=1e-6)
        assert r.adjusted == pytest.approx(100 + 2 * i, abs=1e-6)
        assert (r.trend is None) == (i < 6 or i > 29)


def test_market_change_is_split_into_improvement_and_mix(spark):
    rows = []
    # (month, entity, rate, volume): first the volume moves, then (after a gap) one entity improves, then nobody stays.
    for m, e, rate, volume in [(0, "A", 90.0, 50.0), (0, "B", 50.0, 50.0), (1, "A", 90.0, 75.0), (1, "B", 50.0, 25.0),
                               (3, "A", 90.0, 75.0), (3, "B", 70.0, 25.0), (3, "C", 10.0, 0.0), (4, "D", 60.0, 7.0)]:
        rows += [(e, FLAGSHIP_INDICATOR, _month(m), rate), (e, VOLUME_INDICATOR, _month(m), volume)]
    got = comparisons.market_rate_change(_star(spark, rows + rows[:3])).orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [
        (2, 70.0, None, None, None), (2, 80.0, 10.0, 0.0, 10.0), (2, 85.0, 5.0, 5.0, 0.0), (1, 60.0, -25.0, 0.0, -25.0)
    ]


def test_regional_gaps_compare_states_not_readings(spark):
    def rows(state, entity, values):
        return [(1, f"/in/SCM_{state}_1.ods", i, 3, entity, FLAGSHIP_INDICATOR, "SCM", _month(i), v) for i, v in enumerate(values)]

    long = rows("SP", "A", [80.0, 90.0, None]) + rows("RJ", "A", [60.0] * 9) + rows("BA", "A", [70.0]) + rows("SP", "B", [1.0])
    long += rows("SP", "A", [80.0]) + rows("sp", "A", [0.0])
    got = comparisons.regional_gaps(spark.createDataFrame(long, LONG_SCHEMA)).orderBy("state").collect()
    assert [tuple(r)[3:] for r in got] == [
        ("BA", 1, 70.0, 72.5, -2.5), ("RJ", 9, 60.0, 77.5, -17.5), ("SP", 2, 85.0, 65.0, 20.0)
    ]


def test_recovered_readings(spark):
    headers = ["GRUPO", "VARIAVEL", "mar/19", "2019/04", "MAI-2019", "2019-06", "Total"]
    values = ["Alfa", "Taxa", "87,5", "95%", "1,5%", ("percentage", 0.875), "7"]

    def cell(row, col, value):
        kind, number = value if isinstance(value, tuple) else ("string", None)
        return ("/a.ods", 0, "S", row, col, kind, str(number or value), number, None)

    cells = [cell(8, i + 1, h) for i, h in enumerate(headers)] + [cell(9, i + 1, v) for i, v in enumerate(values)]
    cells += [cells[-2], cell(10, 1, "Beta"), cell(10, 3, "5"), cell(11, 1, "Beta"), cell(11, 2, "Taxa"), cell(11, 3, "1,2,3")]
    sheet = spark.createDataFrame(cells, "path string, sheet_idx int, sheet_name string, row_idx int, col_idx int, "
                                         "cell_type string, text string, number double, date_value timestamp")
    listing = spark.createDataFrame([(1, "/a.ods", "SCM", 2019)], "file_ord bigint, path string, service string, year int")
    got = reshape.recover_readings(sheet, listing).orderBy("col_idx").collect()
    assert [(r.month.month, r.value, r.loaded_value) for r in got] == [
        (3, 87.5, None), (4, 95.0, None), (5, 1.5, None), (6, 87.5, 0.875)
    ]
    assert {(r.entity, r.indicator, r.service, r.row_idx) for r in got} == {("Alfa", "Taxa", "SCM", 9)}


def test_previous_value_across_the_ranges_of_one_month(spark):
    """One entity's month with thousands of different values, below zero and missing ones among them."""
    pick = random.Random(5)
    values = {round(pick.uniform(-50, 5000), 3) for _ in range(5000)} | {0.0, 0.25, -0.25, 1e12}
    rows = [("A", FLAGSHIP_INDICATOR, _month(1), v) for v in values]
    rows += [("A", FLAGSHIP_INDICATOR, _month(1), None), ("A", FLAGSHIP_INDICATOR, _month(0), 7.0), ("A", FLAGSHIP_INDICATOR, _month(2), 8.0)]
    got = {(r.month, r.x): r.previous for r in report.lag_previous(_star(spark, rows)).collect()}
    series = [(_month(0), 0.07), *[(_month(1), v / 100.0) for v in sorted(values)], (_month(1), None), (_month(2), 0.08)]
    assert got == {row: before for row, before in zip(series, [None, *[x for _, x in series]])}

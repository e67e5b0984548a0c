import datetime as dt

from mensura import FLAGSHIP_INDICATOR
from mensura.operators import report


def test_clashing_names_get_their_smallest_id():
    cols = report.report_column_names([("Oi", 7), ("OI", 3), ("month", 9), ("B S.A.", 2)])
    assert cols == [("B S.A.", "B S.A."), ("OI", "OI_3"), ("Oi", "Oi_7"), ("month", "month_9")]


def test_wide_report_columns_are_selectable(spark):
    flagship = "Taxa de Respondidas em 5 dias Úteis"
    entity = spark.createDataFrame([(3, "OI"), (7, "Oi"), (9, "month")], "entity_id bigint, entity string")
    indicator = spark.createDataFrame([(1, flagship)], "indicator_id bigint, indicator string")
    service = spark.createDataFrame([(1, "SMP")], "service_id bigint, service string")
    month = spark.createDataFrame(
        [(1, dt.date(2019, 1, 1), 2019, 1), (2, dt.date(2019, 2, 1), 2019, 2)],
        "month_id bigint, month date, year int, month_num int",
    )
    fact = spark.createDataFrame(
        [(e, 1, 1, m, v) for e in (3, 7, 9) for m, v in ((1, 80.0), (2, 88.0 + e))],
        "entity_id bigint, indicator_id bigint, service_id bigint, month_id bigint, value double",
    )
    star = {"entity": entity, "indicator": indicator, "service": service, "month": month, "fact": fact}
    wide = report.change_report(star)
    assert wide.columns == ["month", "change_pct", "mean_change", "OI_3", "Oi_7", "month_9"]
    row = wide.select("`OI_3`", "`Oi_7`", "`month_9`").first()
    assert all(v is not None for v in row)


def test_the_plan_of_the_wide_report_is_not_built_column_by_column(spark, monkeypatch):
    def star(n: int) -> dict:
        entities = [(i, f"{{Grupo}} d'{i} `S.A.`") for i in range(n)]
        facts = [(i, 1, 1, m, 50.0 + m * (1 + i % 3)) for i in range(n) for m in (1, 2)]
        return {
            "entity": spark.createDataFrame(entities, "entity_id bigint, entity string"),
            "indicator": spark.createDataFrame([(1, FLAGSHIP_INDICATOR)], "indicator_id bigint, indicator string"),
            "service": spark.createDataFrame([(1, "SMP")], "service_id bigint, service string"),
            "month": spark.createDataFrame(
                [(1, dt.date(2019, 1, 1)), (2, dt.date(2019, 2, 1))], "month_id bigint, month date"
            ),
            "fact": spark.createDataFrame(
                facts, "entity_id bigint, indicator_id bigint, service_id bigint, month_id bigint, value double"
            ),
        }

    col, calls = report.F.col, []
    monkeypatch.setattr(report.F, "col", lambda name: (calls.append(name), col(name))[1])
    needed = []
    for n in (5, 60):
        calls.clear()
        wide = report.change_report(star(n))
        needed.append(len(calls))
    assert needed[0] == needed[1]
    assert set(wide.columns[3:]) == {f"{{Grupo}} d'{i} `S.A.`" for i in range(60)}
    assert None not in wide.first()

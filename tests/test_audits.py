"""Every planted violation is found by the constraint and foreign-key audits."""

import datetime as dt

from mensura.operators import quality


def _star(spark):
    long_name = "X" * 101  # made-up over-long company name
    entity = spark.createDataFrame(
        [(1, "ALFA"), (2, "BETA"), (2, "BETA 2"), (3, "ALFA"), (4, None), (5, long_name)],
        "entity_id bigint, entity string",
    )
    indicator = spark.createDataFrame([(1, "Taxa")], "indicator_id bigint, indicator string")
    service = spark.createDataFrame([(1, "SCM"), (2, "SERVICO_LONGO")], "service_id bigint, service string")
    month = spark.createDataFrame(
        [(1, dt.date(2019, 1, 1), 2019, 1), (2, None, None, None)],
        "month_id bigint, month date, year int, month_num int",
    )
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 80.0), (1, 1, 1, 1, 80.0), (9, 1, 1, 1, 5.0), (1, 1, 1, 7, None)],
        "entity_id bigint, indicator_id bigint, service_id bigint, month_id bigint, value double",
    )
    return {"entity": entity, "indicator": indicator, "service": service, "month": month, "fact": fact}


def test_constraint_violations(spark):
    got = {(r.table_name, r.rule, r.detail): r.n for r in quality.check_constraints(_star(spark)).collect()}
    assert got == {
        ("wh_entity", "duplicate_id", "2"): 2,
        ("wh_entity", "duplicate_key", "ALFA"): 2,
        ("wh_entity", "null_key", "*"): 1,
        ("wh_entity", "too_long", "5"): 1,
        ("wh_service", "too_long", "2"): 1,
        ("wh_month", "null_key", "*"): 1,
        ("wh_fact", "null_value", "*"): 1,
        ("wh_fact", "duplicate_fact", "1/1/1/1"): 2,
    }


def test_orphan_keys(spark):
    got = {(r.column_name, r.id): r.n_rows for r in quality.check_foreign_keys(_star(spark)).collect()}
    assert got == {("entity_id", 9): 1, ("month_id", 7): 1}

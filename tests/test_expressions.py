from decimal import Decimal

from pyspark.sql import functions as F

from mensura.functions import expressions as E


def test_parse_number_has_no_locale(spark):
    texts = [" 12 ", "1e3", "", "-", "ND", "1,5", "95%", "nan", "inf", "1d", "0x1p3", "1_000", "1e999", ".5", "-2."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", E.parse_decimal_text(F.col("t")).alias("v")).collect())
    assert got[" 12 "] == 12.0 and got["1e3"] == 1000.0 and got[".5"] == 0.5 and got["-2."] == -2.0
    for bad in ["", "-", "ND", "1,5", "95%", "nan", "inf", "1d", "0x1p3", "1_000", "1e999"]:
        assert got[bad] is None, bad


def test_round3_is_binary_half_even(spark):
    df = spark.createDataFrame([(0.5015,), (0.5035,), (2.0005,), (None,)], "v double")
    got = [r[0] for r in df.select(E.round3(F.col("v"))).collect()]
    assert got[:2] == [0.501, 0.503]
    assert got[2] == float(round(2.0005 * 1000)) / 1000
    assert got[3] is None


def test_month_headers(spark):
    cases = {
        "2019-01": ("2019-01", "2019-01-01", None, True),
        "2019-01-01 00:00:00": ("2019-01", "2019-01-01", None, True),
        "jan 2019/01": ("2019-01", "2019-01-01", None, True),
        "jan/19": (None, None, "no match", True),
        "jan-2019": (None, None, "no match", True),
        "01-2019": (None, None, "no match", True),
        "2019-1": (None, None, "no match", True),
        "Setor": (None, None, "no match", True),
        "2019-13": ("2019-13", None, "invalid month", True),
        "2018-2019": ("2018-20", None, "invalid month", True),
        "2019/01": ("2019-01", "2019-01-01", None, False),
        "Total": (None, None, "no match", False),
    }
    df = spark.createDataFrame([(h,) for h in cases], "h string")
    out = df.select(
        "h", E.month_label(F.col("h")).alias("l"), E.is_month_header(F.col("h")).alias("sel")
    ).select("h", "l", "sel", E.month_from_label(F.col("l")).cast("string").alias("m"),
             E.month_reason(F.col("l")).alias("r"))
    for h, l, sel, m, r in out.collect():
        assert (l, m, r, sel) == cases[h], h


def test_clean_header_strips_unicode_space_and_line_feeds(spark):
    df = spark.createDataFrame([(" 2019-03\n",), ("GRUPO\nECONÔMICO",), (" Total ",)], "h string")
    got = [r[0] for r in df.select(E.clean_header(F.col("h"))).collect()]
    assert got == ["2019-03", "GRUPO ECONÔMICO", "Total"]


def test_decimal4_goes_through_fifteen_digits(spark):
    df = spark.createDataFrame([(80.0, 50.06), (80.0, 72.644), (0.0, 20.0)], "p double, x double")
    got = [r[0] for r in df.select(E.relative_change(F.col("x") / 100.0, F.col("p") / 100.0)).collect()]
    assert got == [Decimal("-0.3743"), Decimal("-0.0919"), None]


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.0001"),), (Decimal("0.0002"),), (Decimal("-0.0001"),), (Decimal("-0.0002"),)],
        "c decimal(18,4)",
    )
    pos = df.filter("c > 0").agg(E.rounded_mean(E.scaled_sum(F.col("c")), F.count("c"))).first()[0]
    neg = df.filter("c < 0").agg(E.rounded_mean(E.scaled_sum(F.col("c")), F.count("c"))).first()[0]
    assert pos == Decimal("0.0002") and neg == Decimal("-0.0002")

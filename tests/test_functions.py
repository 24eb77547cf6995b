"""Column helpers: dates, keys, money and rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pleito.functions import columns as C


def test_strict_date_accepts_only_real_iso_days(spark):
    texts = ["2021-02-28", "2021-02-30", "2021-1-5", "05/01/2021", "", None, " 2021-01-05",
             "2021-01-05 ", "2020-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(C.strict_date("s").alias("d")).collect()]
    assert got == [dt.date(2021, 2, 28), None, None, None, None, None, None, None,
                   dt.date(2020, 2, 29)]


def test_case_key_merges_number_formats(spark):
    df = spark.createDataFrame([("0012345-67.2021.8.26.0100",), ("00123456720218260100",)],
                               "id string")
    keys = {r.k for r in df.select(C.case_key("id").alias("k")).collect()}
    assert keys == {"00123456720218260100"}


def test_fill_money_and_exact_sums(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (float("nan"),), (None,), (-0.3,)], "v double")
    filled = [r.v for r in df.select(C.fill_money("v").alias("v")).collect()]
    assert filled == [0.1, 0.2, 0.0, 0.0, -0.3]
    total = df.select(C.fill_money("v").alias("v")).agg(C.money_sum("v")).first()[0]
    assert total == 0.0


def test_rates_divide_or_scale_first(spark):
    df = spark.createDataFrame([(23, 160), (1, 0)], "p long, w long")
    r = df.select(C.pct_of("p", "w").alias("a"), C.pct_of("p", "w", scale_first=True).alias("b"))
    rows = r.collect()
    assert (rows[0].a, rows[0].b) == (14.37, 14.38)
    assert (rows[1].a, rows[1].b) == (None, None)


def test_row_mean_counts_nulls(spark):
    df = spark.createDataFrame([(100,), (50,), (None,)], "d int")
    got = df.agg(C.row_mean(F.sum("d"), F.count(F.lit(1)))).first()[0]
    assert got == 50.0


def test_utc_date_ignores_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 30, tzinfo=dt.timezone.utc),)],
                                   "t timestamp")
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2024, 1, 1)
        assert df.select(F.to_date("t")).first()[0] == dt.date(2023, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_order_independent_statistics(spark):
    values = [(float(v) / 100,) for v in range(1, 2001)]
    a = spark.createDataFrame(values, "v double").repartition(1)
    b = spark.createDataFrame(values[::-1], "v double").repartition(7)
    stats = [C.exact_mean("v"), C.money_mean("v"), C.money_stddev_pop("v")]
    assert a.agg(*stats).first() == b.agg(*stats).first()


def test_equal_amounts_do_not_deviate(spark):
    from pleito.functions.columns import money_stddev_pop

    amounts = spark.createDataFrame([(1234567.89,)] * 3, "v double")
    assert amounts.agg(money_stddev_pop("v")).first()[0] == 0.0


def test_chi_square_keeps_its_digits_at_billions_of_rows(spark):
    from fractions import Fraction

    from pleito.operators import insights

    cells = [(3_000_000_001, 1_000_000_123, 999_999_000), (1_500_000_000, 500_001_000, 500_000_777), (1_000_000_000, 333_000_000, 167_000_099)]
    names = insights.S.CLOSED_OUTCOMES
    matrix = spark.createDataFrame([(str(k), *row) for k, row in enumerate(cells)], ["risco_inicial", *names])
    n = sum(map(sum, cells))
    expected = lambda r, c: Fraction(sum(r) * sum(x[c] for x in cells), n)
    exact = sum((r[c] - expected(r, c)) ** 2 / expected(r, c) for r in cells for c in range(3))
    found = insights.chi_square(matrix).first().qui_quadrado
    assert abs(found - float(exact)) <= 1e-9 * float(exact)

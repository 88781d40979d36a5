import datetime as dt

from pyspark.sql import functions as F

from adega.functions import cells


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_na_tokens_become_empty(spark):
    tokens = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
              "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", None]
    df = spark.createDataFrame([(t,) for t in tokens] + [(" NA",), ("x",)], "v string")
    out = [r[0] for r in df.select(cells.blank_na_token("v")).collect()]
    assert out == [""] * len(tokens) + [" NA", "x"]


def test_parse_integer(spark):
    rows = [("7",), (" 7 ",), ("\t-3",), ("+4",), ("7.0",), ("",), ("NA",), ("99999999999999999999",), (None,),
            ("1 2",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(cells.parse_integer("v")).collect()]
    assert got == [7, 7, -3, 4, None, None, None, None, None, None]
    ints = [r[0] for r in spark.createDataFrame([("3000000000",), ("12",)], "v string")
            .select(cells.parse_integer("v", "int")).collect()]
    assert ints == [None, 12]


def test_parse_decimal(spark):
    rows = [("12.50",), ("1,5",), ("12.50 €",), (".5",), ("3.",), ("1e3",), ("-2.5E-1",), ("NaN",), ("1e999",),
            (" 4 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(cells.parse_decimal("v")).collect()]
    assert got == [12.5, None, None, 0.5, 3.0, 1000.0, -0.25, None, None, 4.0]


def test_parse_timestamp(spark):
    rows = ["2024-07-17 00:51:18", "2024-07-17T00:51:18", "2023-03-14", "23/07/2024 18:15", "2023-13-01",
            "2023-02-30", "", None, " 2023-01-02 03:04:05 ", "2023-01-01 24:00:00"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "v string")
           .select(cells.parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 7, 17, 0, 51, 18), dt.datetime(2024, 7, 17, 0, 51, 18),
                   dt.datetime(2023, 3, 14), None, None, None, None, None, dt.datetime(2023, 1, 2, 3, 4, 5), None]


def test_time_tuple(spark):
    rows = [([2025, 11, 3, 10, 5, 0, 0, 307, 0],), ([2025, 11, 3],), ([2025, 13, 1],), ([2025],), (None,),
            ([2025, 1, 1, 0, 0, 60, 0, 1, 0],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<int>")
           .select(cells.time_tuple_to_timestamp("v")).collect()]
    assert got == [dt.datetime(2025, 11, 3, 10, 5), dt.datetime(2025, 11, 3), None, None, None, None]


def test_completed_years_and_date_key(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2025, 2, 28)), (dt.date(2000, 2, 29), dt.date(2025, 3, 1)),
                                (None, dt.date(2025, 3, 1))], "b date, a date")
    got = [r[0] for r in df.select(cells.completed_years(F.col("b"), F.col("a"))).collect()]
    assert got == [24, 25, None]
    assert _one(spark, cells.date_key(F.col("v")), dt.date(2025, 11, 23), "v date") == 20251123

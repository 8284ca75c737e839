from pyspark.sql import functions as F

from starmart.functions import is_weekend, round_half_even, strip_text, title_case
from starmart.sources.calendar import calendar_dimension


def test_title_case_starts_words_after_any_non_letter(spark):
    rows = [("o'neil",), ("north-east",), ("3d tv",), ("NATION_a",), (None,), ("élan DU nord",)]
    df = spark.createDataFrame(rows, "s string")
    out = [r[0] for r in df.select(title_case("s")).collect()]
    assert out == ["O'Neil", "North-East", "3D Tv", "Nation_A", None, "Élan Du Nord"]


def test_title_case_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([("d'chaol high-lands",), ("D'CHAOL HIGH-LANDS",)], "s string")
    once = df.select(title_case("s").alias("t"))
    twice = once.select(title_case("t").alias("t"))
    assert [r.t for r in once.collect()] == ["D'Chaol High-Lands"] * 2
    assert once.collect() == twice.collect()


def test_strip_removes_tabs_and_newlines(spark):
    df = spark.createDataFrame([("\t a \n",), ("  b  c ",), ("",)], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == ["a", "b  c", ""]


def test_round_half_even_matches_binary_doubles(spark):
    df = spark.createDataFrame([(2.675,), (1.015,), (0.125,), (2.665,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [2.68, 1.01, 0.12, 2.66]


def test_calendar_covers_both_ends(spark):
    cal = calendar_dimension(spark, "2022-01-01", "2024-12-31")
    rows = cal.orderBy("date_id").collect()
    assert len(rows) == 1096
    assert rows[0].date_id == 20220101 and rows[0].is_weekend is True and rows[0].month_name == "January"
    assert rows[-1].date_id == 20241231 and rows[-1].quarter == 4


def test_is_weekend_saturday_and_sunday(spark):
    df = spark.createDataFrame([("2024-06-08",), ("2024-06-09",), ("2024-06-10",)], "d string")
    out = [r[0] for r in df.select(is_weekend(F.to_date("d"))).collect()]
    assert out == [True, True, False]

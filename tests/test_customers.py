"""Cohorts, known revenue, unusual days, related products and identities over small rows made up for the tests."""

import datetime as dt
import random

import pytest

from starmart.operators import history
from starmart.schemas import FACT_SALES

D = dt.date


def sale(sid, day, customer, amount, loaded=dt.datetime(2022, 1, 5), product="P1"):
    return (sid, day, customer, product, "R01", 1.0, 0.0, amount, "UPI", loaded.replace(tzinfo=dt.timezone.utc))


def test_cohorts_have_rows_for_months_without_buyers(spark):
    rows = [
        sale("S1", 20220110, "A", 10.0), sale("S2", 20220120, "A", None), sale("S3", 20220110, "B", 5.0), sale("S4", 20220301, "A", 7.5),
        sale("S5", 20220201, "C", None), sale("S6", 20220401, None, 9.0), sale("S7", 20250101, "A", 9.0), sale("S8", 20220231, "D", 9.0),
    ]
    got = history.cohort_retention(spark.createDataFrame(rows, FACT_SALES), D(2022, 1, 1), D(2024, 12, 31)).collect()
    assert sorted(tuple(r) for r in got) == [
        (D(2022, 1, 1), 0, 2, 2, 1.0, 15.0), (D(2022, 1, 1), 1, 2, 0, 0.0, 0.0), (D(2022, 1, 1), 2, 2, 1, 0.5, 7.5),
        (D(2022, 2, 1), 0, 1, 1, 1.0, 0.0), (D(2022, 2, 1), 1, 1, 0, 0.0, 0.0),
    ]


def test_revenue_follows_corrections_of_a_sale(spark):
    first, midnight = dt.datetime(2022, 1, 31, 23, 59, 59), dt.datetime(2022, 3, 1)
    # Sent in January, sent again at the very start of March for another month, then without an amount.
    rows = [
        sale("S1", 20220110, "A", 10.0, first), sale("S1", 20220110, "A", 10.0, first), sale("S1", 20220210, "A", 4.0, midnight),
        sale("S1", 20220210, "A", None, dt.datetime(2022, 4, 2)), sale("S2", 20220211, "A", 6.0, first), sale("S3", 20220230, "A", 6.0, first),
    ]
    got = history.revenue_as_known(spark.createDataFrame(rows, FACT_SALES), D(2022, 1, 1), D(2022, 3, 1)).collect()
    assert {(r.month.month, r.as_of.month): (r.sales, r.revenue, r.completeness) for r in got} == {
        (1, 2): (1, 10.0, None), (1, 3): (1, 10.0, None), (1, 4): (0, 0.0, None), (1, 5): (0, 0.0, None),
        (2, 3): (1, 6.0, 1.0), (2, 4): (2, 10.0, pytest.approx(10 / 6)), (2, 5): (2, 6.0, 1.0), (3, 4): (0, 0.0, None), (3, 5): (0, 0.0, None),
    }


def test_a_planted_day_is_unusual_and_a_season_is_not(spark):
    draw = random.Random(1)
    start = D(2023, 1, 1)
    rows = []
    for i in range(365):
        # A slow swell to four times the usual revenue, and one odd day in quiet times.
        usual = 100 * (1 + 3 * max(0, 1 - abs(i - 250) / 90)) + draw.uniform(-10, 10)
        rows.append(("North", start + dt.timedelta(i), usual * (3 if i == 100 else 1)))
    rows += [("Only", start, 5.0), ("Calm", start, 1.0), ("Calm", start + dt.timedelta(3), 9.0), (None, start, 1.0), ("North", None, 1e9)]
    got = history.unusual_days(spark.createDataFrame(rows, "region_name string, date date, total_amount double")).collect()
    assert [r.date for r in got if r.unusual and r.region_name == "North"] == [start + dt.timedelta(100)]
    assert [(r.expected, r.spread, r.unusual) for r in got if r.region_name == "Only"] == [(None, None, False)]
    assert sorted(r.revenue for r in got if r.region_name == "Calm") == [0.0, 0.0, 1.0, 9.0]


def edits(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]

"""How likely customers are to buy in the coming quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.operators.cleaning import dealt_by
from starmart.operators.materialize import checkpoint

# A model learns from this many quarters before the one it scores.
TRAINING_QUARTERS = 4
FEATURES = ["often", "lately", "this_year", "since_last", "since_first"]


def _quarters_before(day: dt.date, quarters: int) -> dt.date:
    """The first of the month that many quarters earlier (later, if negative)."""
    month = day.year * 12 + day.month - 1 - 3 * quarters
    return dt.date(month // 12, month % 12 + 1, 1)


def repurchase_scores(sales: DataFrame, as_ofs: list[dt.date], known_until: dt.date) -> DataFrame:
    """Per day of ``as_ofs`` (firsts of months) and customer with an earlier sale: ``score`` and ``bought``.

    The score is the probability of a sale in the three months from that day on, by a logistic regression that
    has seen only earlier sales: it learns from the four quarters before.  ``bought`` tells whether there was
    one, and is null where the quarter ends after ``known_until``.  Sales without a customer or a valid date are
    left out; repeated rows count as often as they occur.  Without any earlier quarter to learn from, scores are 0.5.
    """
    cuts = sorted({_quarters_before(day, back) for day in as_ofs for back in range(TRAINING_QUARTERS + 1)})
    dated = sales.select("customer_id", date_from_key(F.col("date_id")).alias("day")).where("customer_id is not null and day is not null")

    # One pass over the sales: a customer's history at every cut is a column of its own.
    def at(cut: dt.date):
        day, before = F.col("day"), F.col("day") < F.lit(cut)
        first, last = F.min(F.when(before, day)), F.max(F.when(before, day))
        return F.struct(
            F.lit(cut).alias("as_of"),
            F.log1p(F.count_if(before)).alias("often"),
            F.log1p(F.count_if(before & (day >= F.lit(_quarters_before(cut, 1))))).alias("lately"),
            F.log1p(F.count_if(before & (day >= F.lit(_quarters_before(cut, 4))))).alias("this_year"),
            F.log1p(F.datediff(F.lit(cut), last)).alias("since_last"),
            F.log1p(F.datediff(F.lit(cut), first)).alias("since_first"),
            (F.count_if(~before & (day < F.lit(_quarters_before(cut, -1)))) > 0).alias("bought"),
        )

    states = dealt_by(dated, "customer_id").groupBy("customer_id").agg(F.array(*map(at, cuts)).alias("states"))
    states = states.select("customer_id", F.inline("states")).where("since_last is not null")
    states = checkpoint(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(states).select("customer_id", "as_of", "features", "bought"))

    scored = []
    for day in as_ofs:
        learnt = states.where((F.col("as_of") < F.lit(day)) & (F.col("as_of") >= F.lit(_quarters_before(day, TRAINING_QUARTERS))))
        learnt = learnt.withColumn("label", F.col("bought").cast("double"))
        rows, score = states.where(F.col("as_of") == F.lit(day)), F.lit(0.5)
        if not learnt.isEmpty():
            rows = LogisticRegression(regParam=1e-4).fit(learnt).transform(rows)
            # Rounded, as the last digits depend on how the rows were split over tasks.
            score = F.round(vector_to_array("probability")[1], 6)
        known = _quarters_before(day, -1) <= known_until + dt.timedelta(days=1)
        bought = F.col("bought") if known else F.lit(None).cast("boolean")
        scored.append(rows.select("customer_id", "as_of", score.alias("score"), bought.alias("bought")))
    out = scored[0]
    for more in scored[1:]:
        out = out.union(more)
    return out

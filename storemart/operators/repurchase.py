"""How likely each customer is to buy again in the coming month, learned from earlier months.

Every earlier month is an example of what happened next: what was known of a
customer at its start, and whether the customer bought in it. A logistic model
fitted on these examples scores what is known today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.operators.enrich import enriched_rollup
from storemart.session import materialize
from storemart.sources.tables import Dimensions

EXAMPLE_MONTHS = 12  # months before the scored one that the model learns from
RECENT_DAYS = 90


def _known_at(start: Column, month: int) -> Column:
    """What a customer's purchase days tell at ``start``, and whether the customer bought in the month that follows."""
    day = F.col("sales_date")
    before = day < start
    return F.struct(
        F.lit(month).alias("months_ago"),
        F.count_if(before).alias("days"),
        F.count_if(before & (day >= F.date_sub(start, RECENT_DAYS))).alias("recent_days"),
        F.datediff(start, F.max(F.when(before, day))).alias("last_days_ago"),
        (F.count_if((day >= start) & (day < F.add_months(start, 1))) > 0).cast("double").alias("bought"),
    )


def purchase_history(sales: DataFrame, dims: Dimensions, as_of: dt.date, months: int = EXAMPLE_MONTHS) -> DataFrame:
    """One row per customer and month start up to ``as_of``, once the customer has bought.

    Columns: customer_id, months_ago (0: ``as_of`` itself), days (distinct
    purchase days before the month), recent_days, last_days_ago, bought (in the
    month; always 0 for ``as_of``). Sales from ``as_of`` on are not read.
    Repeated sales collapse to days before they are shuffled, so no customer
    holds more rows than there are days.
    """
    past = sales.where(F.col("sales_date") < F.lit(as_of))
    days = enriched_rollup(past, dims, ["customer_id", "sales_date"])
    starts = [_known_at(F.add_months(F.lit(as_of), -k), k) for k in range(months + 1)]
    history = days.groupBy("customer_id").agg(F.array(*starts).alias("starts"))
    return history.select("customer_id", F.inline("starts")).where(F.col("days") > 0)


def _features() -> list[Column]:
    """Each grows with the chance of another purchase."""
    return [F.log1p("days"), F.log1p("recent_days"), -F.log1p("last_days_ago")]


def fit_repurchase_model(examples: DataFrame) -> list[float] | None:
    """Intercept and weights of the features; None when the examples don't hold both outcomes.

    Some months sell more than others to everybody. Each month therefore has a
    level of its own, so that the weights compare customers within a month; the
    intercept is that of an average month.

    No weight is negative: more and later purchases never lower a score, however
    few the examples. Weights are rounded, so the order in which partial sums
    arrive doesn't show in the scores.
    """
    least, most, months = examples.agg(F.min("bought"), F.max("bought"), F.sort_array(F.collect_set("months_ago"))).first()
    if least == most:
        return None
    n = len(_features())
    levels = [(F.col("months_ago") == k).cast("double") for k in months]
    bounds = [0.0] * n + [float("-inf")] * len(levels)
    model = LogisticRegression(
        featuresCol="features", labelCol="bought", family="binomial", regParam=0.001, maxIter=100, tol=1e-9,
        lowerBoundsOnCoefficients=DenseMatrix(1, len(bounds), bounds),
    ).fit(examples.select("bought", array_to_vector(F.array(*_features(), *levels)).alias("features")))
    weights = [float(w) for w in model.coefficients]
    return [round(w, 4) for w in (model.intercept + sum(weights[n:]) / len(levels), *weights[:n])]


def repurchase_score(sales: DataFrame, dims: Dimensions, as_of: dt.date) -> DataFrame:
    """customer_id and score, the estimated probability of a purchase in the month from ``as_of``.

    Every customer with an enriched sale before ``as_of`` is scored. Where the
    past holds no month to learn from, or all customers did the same in it, the
    score is the chance of a purchase at one purchase day in a year per day seen.
    """
    history = materialize(purchase_history(sales, dims, as_of), "purchase-history")
    weights = fit_repurchase_model(history.where("months_ago > 0"))
    if weights is None:
        score = 1 - F.exp(-F.col("days") / 12)
    else:
        score = 1 / (1 + F.exp(-sum((F.lit(w) * f for w, f in zip(weights[1:], _features())), F.lit(weights[0]))))
    return history.where("months_ago = 0").select("customer_id", score.alias("score"))

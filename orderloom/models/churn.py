"""Predict the probability that an active customer places no order in the next 90 days, using logistic regression.

Order history is split into 90-day windows counted back from the report day. Each window in which a customer ordered
is one example, with features as of the window end and a label indicating whether the next window had no orders.
"""

import logging
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lead,
    least,
    lit,
    log1p,
    when,
)

from orderloom.functions.dates import seconds_between, timestamp_ntz_literal
from orderloom.operators.lines import exclude_guests
from orderloom.session import run_concurrently
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint

log = logging.getLogger(__name__)

CURRENT, HOLDOUT = 0, 1

# Round the coefficients so that predictions do not depend on task completion order.
WEIGHT_DECIMALS = 4


def build_examples(shop: Shop) -> DataFrame:
    """Build `features` and the `churned` label per customer and `window` with an order (0 is the latest).

    Features only use data available at the end of the window.
    """
    window_days = shop.rules.active_days
    age_days = (
        seconds_between(col("order_ts"), timestamp_ntz_literal(shop.clock.eod)) / 86400
    )
    windows = (
        exclude_guests(shop.orders)
        .withColumn("age", age_days)
        .groupBy(
            "customer_id",
            greatest(ceil(col("age") / window_days) - 1, lit(0)).alias("window"),
        )
        .agg(
            count("*").alias("orders"),
            F.sum("order_total").alias("spend"),
            F.min("age").alias("newest"),
            F.max("age").alias("oldest"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(desc("window"))
    window_end = windows.window * window_days
    recency = windows.newest - window_end
    lifetime_orders = F.sum("orders").over(customer_window)
    features = array(
        recency / window_days,
        log1p(recency),
        log1p(F.max("oldest").over(customer_window) - window_end),
        F.log("orders"),
        F.log(F.sum("orders").over(customer_window.rangeBetween(-3, 0))),
        F.log(lifetime_orders),
        log1p(
            greatest(
                F.sum("spend").over(customer_window).cast("double") / lifetime_orders,
                lit(0),
            )
        ),
    )
    retained = lead("window").over(customer_window).eqNullSafe(windows.window - 1)
    churned = when(windows.window > CURRENT, ~retained)
    return windows.select(
        "customer_id", "window", features.alias("features"), churned.alias("churned")
    )


def fit(examples: DataFrame, window: int, min_examples: int) -> Column:
    """Train on the windows before `window` and return a churn probability expression.

    Sample weights halve with each older window.
    """
    training = examples.filter(examples.window > window)
    churned, retained = training.agg(
        count_if("churned"), count_if(~training.churned)
    ).first()
    if min(churned, retained) < min_examples:
        log.warning(
            "Only %d lost and %d kept customers to learn from; everyone gets the overall rate",
            churned,
            retained,
        )
        return lit((churned + 1) / (churned + retained + 2))
    # With so few features, Newton's method needs a tenth of the iterations of gradient descent.
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.005, tol=1e-5
    ).fit(
        training.select(
            array_to_vector(training.features).alias("features"),
            training.churned.cast("double").alias("label"),
            F.pow(0.5, least(training.window - window, lit(20))).alias("weight"),
        )
    )
    intercept, *weights = (
        round(float(weight), WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        col("features")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-log_odds))


def churn_prediction(shop: Shop, min_examples: int = 20) -> DataFrame:
    """Predict churn for customers in the current window and in the preceding holdout window, which has labels.

    If either class has fewer than `min_examples` examples, log a warning and fall back to the overall churn rate.
    """
    examples = checkpoint(build_examples(shop))
    fit_jobs = (
        partial(fit, examples, window, min_examples) for window in (CURRENT, HOLDOUT)
    )
    current_probability, holdout_probability = run_concurrently(shop.spark, *fit_jobs)
    is_current = examples.window == CURRENT
    return examples.filter(examples.window <= HOLDOUT).select(
        when(is_current, "current").otherwise("holdout").alias("phase"),
        "customer_id",
        "churned",
        when(is_current, current_probability)
        .otherwise(holdout_probability)
        .alias("churn_probability"),
    )

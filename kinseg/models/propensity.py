"""Repeat-purchase propensity model."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from kinseg.domain import DEFAULT_RUN_DATE, ORDER_WINDOW_MONTHS
from kinseg.features.purchases import filter_orders_with_buyer
from kinseg.functions.dates import Period, add_months, lookback_period
from kinseg.functions.numeric import as_vector, dot_product
from kinseg.models.fitting import fit_logistic_regression
from kinseg.session import cached
from kinseg.sources import Source, read_table

_FEATURES = (
    "orders",
    "orders_in_half_year",
    "orders_in_year",
    "months_since_last",
    "months_since_first",
)


def build_repurchase_examples(
    orders: DataFrame, cutoff: date, horizon_end: date
) -> DataFrame:
    """Build log-scaled features as of ``cutoff`` and a repurchase label for each buyer in the preceding two years."""
    order_day = col("order_day")
    past_order_day = when(order_day <= cutoff, order_day)
    feature_exprs = [
        count(past_order_day),
        count_if(past_order_day > add_months(cutoff, -6)),
        count_if(past_order_day > add_months(cutoff, -12)),
        datediff(lit(cutoff), F.max(past_order_day)) / 30,
        datediff(lit(cutoff), F.min(past_order_day)) / 30,
    ]
    return (
        filter_orders_with_buyer(
            orders, Period(add_months(cutoff, -ORDER_WINDOW_MONTHS), horizon_end)
        )
        .groupBy("prnts_cstmr_id")
        .agg(
            count(past_order_day).alias("past_orders"),
            bool_or(order_day > cutoff).alias("bought_again"),
            *[
                log1p(expr).alias(name)
                for name, expr in zip(_FEATURES, feature_exprs, strict=True)
            ],
        )
        .filter(col("past_orders") > 0)
    )


def fit_propensity_score(examples: DataFrame) -> Column:
    """Fit a regularised logistic regression and return the repurchase probability as a column expression.

    ``examples`` is the output of ``build_repurchase_examples``.
    """
    label = col("bought_again").cast("double").alias("label")
    with cached(
        examples.select(array_to_vector(as_vector(_FEATURES)).alias("features"), label)
    ) as train_df:
        if (
            min(
                train_df.selectExpr(
                    "count_if(label = 0)", "count_if(label = 1)"
                ).first()
            )
            == 0
        ):
            raise ValueError(
                "nothing to learn from: the earlier orders lack buyers who did, or who did not, buy again"
            )
        model = fit_logistic_regression(train_df, regParam=0.01)
    # Round off the floating-point noise caused by row order so that scores are reproducible.
    log_odds = dot_product(_FEATURES, model.coefficients.toArray().round(6)) + round(
        model.intercept, 6
    )
    return 1 / (1 + exp(-log_odds))


def repeat_purchase_propensity(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 6,
) -> DataFrame:
    """Return each buyer's predicted probability of repurchasing by the run date, along with the actual outcome.

    Buyers are scored as of a cutoff ``months`` months before the run date. Training labels come from the ``months``
    months before the cutoff, so later data cannot leak into a score. If the order history is shorter than twice
    that, they come from its second half instead, and the probabilities are compounded to the full horizon.
    """
    orders = read_table(spark, source, "order_history")
    cutoff = add_months(run_date, -months)
    history = filter_orders_with_buyer(
        orders, lookback_period(cutoff, ORDER_WINDOW_MONTHS)
    )
    score = lit(None).cast("double")
    if first_day := history.agg(F.min("order_day")).first()[0]:
        full_horizon = cutoff - add_months(cutoff, -months)
        horizon = min(full_horizon, (cutoff - first_day) / 2)
        score = 1 - F.pow(
            1
            - fit_propensity_score(
                build_repurchase_examples(orders, cutoff - horizon, cutoff)
            ),
            full_horizon / horizon,
        )
    buyers = build_repurchase_examples(orders, cutoff, run_date)
    return buyers.select(
        "prnts_cstmr_id", "past_orders", "bought_again", score.alias("score")
    )

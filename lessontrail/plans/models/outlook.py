"""Purchase and churn prediction for recently active users over a two-week horizon.

Both models are logistic regressions on a user's last four weeks of activity. Training features
are computed as of two weeks before the cutoff, the latest date with fully observed labels. No
data after the cutoff is read.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import parse_day, shift_day, to_date
from lessontrail.functions.events import (
    is_order_complete,
    is_video_complete,
    is_order_page_view,
    all_not_null,
    is_video_start,
)
from lessontrail.schema import SIGN_UP
from lessontrail.sources.scratch import materialize

HORIZON_DAYS = 14
_HISTORY_DAYS = 28

# Regularization strength as an equivalent number of users, so it decreases as the data grows.
_REGULARIZATION_USERS = 15


def train_order_model(events: DataFrame, cutoff: str, model: str) -> None:
    """Train the order propensity model and save it to the path ``model``, which must not exist."""
    _train(events, cutoff, model, F.col("orders_later"))


def train_churn_model(events: DataFrame, cutoff: str, model: str) -> None:
    """Train the churn model and save it to the path ``model``, which must not exist."""
    _train(events, cutoff, model, ~F.col("active_later"))


def predict_orders(events: DataFrame, cutoff: str, model: str) -> DataFrame:
    """Score users active in the two weeks up to the cutoff with a saved order model.

    ``score`` is the probability of an order in the next two weeks, used to target offers.
    ``active_days`` counts the user's active days in the last two weeks.
    """
    return _predict(events, cutoff, model).selectExpr(
        "uid", "active_days", "chance AS score"
    )


def predict_churn(events: DataFrame, cutoff: str, model: str) -> DataFrame:
    """Score users active in the two weeks up to the cutoff with a saved churn model.

    ``churn_chance`` is the probability of no activity in the next two weeks, used to target
    reminders. ``last_dt`` is the user's last active day.
    """
    return _predict(events, cutoff, model).selectExpr(
        "uid", "last_dt", "chance AS churn_chance"
    )


def _train(events: DataFrame, cutoff: str, model: str, label: Column) -> None:
    users = _summarize_recent_users(
        events, as_of=shift_day(cutoff, -HORIZON_DAYS), known_until=cutoff
    )
    features = _feature_columns()
    # Add one low-weight example per class so the fit is defined when the data has only one class.
    prior = events.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    training_data = materialize(
        users.select(F.array(*features), label.cast("double"), F.lit(1.0))
        .union(prior)
        .toDF("features", "label", "weight")
    )
    # With so few features, Newton's method needs a fifth as many passes as gradient descent.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_REGULARIZATION_USERS / training_data.count(),
        tol=1e-3,
    )
    estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    ).save(model)


def _predict(events: DataFrame, cutoff: str, model: str) -> DataFrame:
    users = _summarize_recent_users(events, as_of=cutoff, known_until=cutoff)
    user_features = users.withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )
    predictions = GeneralizedLinearRegressionModel.load(model).transform(user_features)
    return predictions.withColumn("chance", F.round("prediction", 6))


def _summarize_recent_users(
    events: DataFrame, as_of: str, known_until: str
) -> DataFrame:
    """Aggregate history and later outcomes for users active in the two weeks up to ``as_of``."""
    day = F.col("dt")
    daily_activity = (
        events.filter(
            all_not_null("uid")
            & day.between(shift_day(as_of, 1 - _HISTORY_DAYS), known_until)
        )
        .groupBy("uid", "dt")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("is_vip") == 1).alias("member_events"),
            F.count_if(is_video_start()).alias("starts"),
            F.count_if(is_video_complete()).alias("finishes"),
            any_match(F.col("event_key") == SIGN_UP).alias("signed_up"),
            any_match(is_order_page_view()).alias("saw_page"),
            any_match(is_order_complete()).alias("ordered"),
        )
        .withColumn(
            "age",
            F.coalesce(F.datediff(F.lit(to_date(as_of)), parse_day(day)), F.lit(0)),
        )
    )
    in_history = day <= as_of
    is_recent = day.between(shift_day(as_of, 1 - HORIZON_DAYS), as_of)
    sum_columns = ("events", "member_events", "starts", "finishes")
    return (
        daily_activity.groupBy("uid")
        .agg(
            *[
                F.sum(F.when(in_history, F.col(name))).alias(name)
                for name in sum_columns
            ],
            F.count_if(in_history).alias("history_days"),
            F.count_if(is_recent).alias("active_days"),
            F.count_if(in_history & (F.col("age") < 7)).alias("week_days"),
            F.count_if(in_history & F.col("saw_page")).alias("page_days"),
            F.max(F.when(is_recent, day)).alias("last_dt"),
            F.min(F.when(in_history, F.col("age"))).alias("days_since_last"),
            F.max(F.when(in_history, F.col("age"))).alias("days_since_first"),
            any_match(in_history & F.col("signed_up")).alias("signed_up"),
            any_match(in_history & F.col("ordered")).alias("ordered"),
            any_match(~in_history).alias("active_later"),
            any_match(~in_history & F.col("ordered")).alias("orders_later"),
        )
        .filter("active_days > 0")
    )


def _feature_columns() -> list[Column]:
    is_non_member = "double(NOT (ordered OR 2 * member_events > events))"
    feature_exprs = (
        "log1p(days_since_last)",
        "log1p(days_since_first)",
        "log1p(week_days)",
        "log1p(active_days)",
        "log1p(history_days)",
        "log1p(events / history_days)",
        "log1p(finishes)",
        "least((finishes + 1) / (starts + 2), 1D)",
        "log1p(page_days)",
        "page_days / (history_days + 1)",
        "double(signed_up)",
        "double(ordered)",
        is_non_member,
        f"{is_non_member} * log1p(active_days)",
    )
    return [F.expr(expr) for expr in feature_exprs]

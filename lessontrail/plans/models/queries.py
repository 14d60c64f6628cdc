"""Queries that train and apply the models on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from lessontrail.plans.defaults import FIRST_LOADED_DAY, TRAINING_CUTOFF
from lessontrail.plans.models import forecast, outlook, recommendations, segments
from lessontrail.sources.snapshot import Snapshot


def predict_order(
    spark: SparkSession, folder: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recently active user's order probability for the two weeks after the cutoff."""
    snapshot = Snapshot(spark, folder)
    outlook.train_order_model(snapshot.events, cutoff, snapshot.scratch("model"))
    return outlook.predict_orders(snapshot.events, cutoff, snapshot.scratch("model"))


def predict_churn(
    spark: SparkSession, folder: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recently active user's churn probability for the two weeks after the cutoff."""
    snapshot = Snapshot(spark, folder)
    outlook.train_churn_model(snapshot.events, cutoff, snapshot.scratch("model"))
    return outlook.predict_churn(snapshot.events, cutoff, snapshot.scratch("model"))


def learner_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's activity counts and segment."""
    snapshot = Snapshot(spark, folder)
    return segments.build_segments(snapshot.events, snapshot.scratch("segments.json"))


def recommend_videos(
    spark: SparkSession, folder: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unstarted videos for each learner."""
    return recommendations.recommend_videos(Snapshot(spark, folder).events, cutoff)


def forecast_channel_users(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_LOADED_DAY,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast daily active users per channel for the week after the cutoff."""
    return forecast.forecast_channel_users(
        Snapshot(spark, folder).events, first_day, cutoff
    )

"""Entry points that run the account jobs on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from lessontrail.plans.accounts import anomalies, links
from lessontrail.sources.results import FLAGGED_USERS
from lessontrail.sources.snapshot import Snapshot


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the group of linked accounts that each account belongs to."""
    return links.group_linked_accounts(Snapshot(spark, folder).log_lines)


def hops_from_flagged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts connected to flagged users, with their distance in hops."""
    snapshot = Snapshot(spark, folder)
    return links.hops_from_flagged_users(
        snapshot.log_lines, snapshot.result(FLAGGED_USERS)
    )


def score_abnormal_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's anomaly score for bot-like behavior, with the underlying signals."""
    snapshot = Snapshot(spark, folder)
    return anomalies.score_abnormal_users(snapshot.events, snapshot.members)

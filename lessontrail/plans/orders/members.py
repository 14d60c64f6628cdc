"""Update the members table and reconcile it with the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.events import all_not_null
from lessontrail.operators.parsing import parse_valid_events
from lessontrail.schema import COMPLETE_ORDER
from lessontrail.sources.results import MEMBERS
from lessontrail.sources.scratch import materialize
from lessontrail.sources.store import ResultStore, replace, upsert


def add_buyers_to_members(log_lines: DataFrame, store: ResultStore) -> DataFrame:
    """Upsert logged-in users with a completed order in the uploaded log into the members table.

    Only new members are written, unless the table has duplicates or nulls, in which case it is
    rewritten once without them. Returns all members, with whether this run added them, and their
    order count and first order time in the log.
    """
    buyers = (
        parse_valid_events(log_lines, COMPLETE_ORDER)
        .filter("uid != ''")
        .groupBy("uid")
        .agg(
            F.count_distinct("event_time").alias("new_orders"),
            F.min("event_time").alias("first_order_time"),
        )
    )
    existing_members = store.read(MEMBERS)
    merged = materialize(
        _get_distinct_members(existing_members)
        .join(buyers, "uid", "full")
        .selectExpr(
            "uid",
            "listed IS NULL AS added",
            "nvl(new_orders, 0) AS new_orders",
            "first_order_time",
        )
    )
    has_valid_keys = (
        existing_members.groupBy("uid")
        .count()
        .filter("uid IS NULL OR count > 1")
        .isEmpty()
    )
    store.commit(
        [
            (
                upsert(MEMBERS, merged.filter("added"))
                if has_valid_keys
                else replace(MEMBERS, merged)
            )
        ]
    )
    return merged


def vip_flag_mismatches(events: DataFrame, members: DataFrame) -> DataFrame:
    """Return users whose latest ``is_vip`` flag does not match the members table.

    ``problem`` is ``not_listed`` if the flag is set for a non-member, ``flag_off`` if it is unset
    for a member, and ``never_seen`` for a member with no event that has a valid flag.
    """
    latest_activity = (
        events.filter(all_not_null("uid", "event_time") & F.col("is_vip").isin(0, 1))
        .groupBy("uid")
        .agg(
            F.max("event_time").alias("last_time"),
            F.max(F.when(F.col("is_vip") == 1, F.col("event_time"))).alias(
                "last_member_time"
            ),
        )
    )
    has_vip_flag = F.expr("last_member_time <=> last_time")
    is_member = all_not_null("listed")
    mismatch_type = (
        F.when(F.col("last_time").isNull(), "never_seen")
        .when(has_vip_flag & ~is_member, "not_listed")
        .when(~has_vip_flag & is_member, "flag_off")
    )
    return (
        latest_activity.join(_get_distinct_members(members), "uid", "full")
        .select("uid", mismatch_type.alias("problem"), "last_time")
        .filter(all_not_null("problem"))
    )


def _get_distinct_members(members: DataFrame) -> DataFrame:
    return (
        members.filter(all_not_null("uid"))
        .selectExpr("uid", "true AS listed")
        .distinct()
    )

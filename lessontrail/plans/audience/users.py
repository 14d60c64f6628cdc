"""User-level reports: profiles, membership history, sessions and app version changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.days import floor_to
from lessontrail.functions.events import (
    is_order_complete,
    is_video_complete,
    is_order_page_view,
    all_not_null,
    is_video_start,
)
from lessontrail.operators.sequences import (
    merge_spans,
    number_periods,
    range_bucket,
    with_previous,
)
from lessontrail.schema import EVENT_KEY_COLUMNS
from lessontrail.sources.store import ResultStore, Table, replace

SESSION_GAP_SECONDS = 1800

PROFILES = Table(
    "user_profiles",
    "uid string, username string, gender string, level int, is_vip int, os string,"
    " version string, active_days bigint, videos_finished bigint, order_count bigint",
    ("uid",),
)

_USER_ATTRIBUTES = ("username", "gender", "level", "is_vip", "os", "version")


def lifetime_counts(events: DataFrame, *metrics: str) -> DataFrame:
    """Compute ``active_days`` and the requested distinct-count metrics per user.

    Supported metrics are ``videos_started``, ``videos_finished``, ``page_visits`` and
    ``order_count``. An event contributes to at most one of them, so each event expands to only two
    rows regardless of how many metrics are requested.
    """
    event_time = F.col("event_time").cast("string")
    specs = {
        "videos_started": (is_video_start(), F.col("video_id")),
        "videos_finished": (is_video_complete(), F.col("video_id")),
        "page_visits": (is_order_page_view(), event_time),
        "order_count": (is_order_complete(), event_time),
    }

    def build_entry(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("count_name"), value.alias("thing"))

    metric_entry = F.coalesce(
        *[F.when(specs[m][0], build_entry(m, specs[m][1])) for m in metrics]
    )
    return (
        events.filter(all_not_null("uid"))
        .select(
            "uid",
            F.inline(F.array(build_entry("active_days", F.col("dt")), metric_entry)),
        )
        .filter(all_not_null("thing"))
        .distinct()
        .groupBy("uid")
        .agg(
            *[
                F.count_if(F.col("count_name") == m).alias(m)
                for m in ("active_days", *metrics)
            ]
        )
    )


def build_user_profiles(events: DataFrame, store: ResultStore) -> DataFrame:
    """Store and return one profile per user: latest known attributes and lifetime activity.

    Each attribute independently takes its latest non-null value, so a null in a newer event does
    not overwrite it.
    """
    latest_values = [
        F.max(F.when(all_not_null(name), F.struct("last_time", name)))[name].alias(name)
        for name in _USER_ATTRIBUTES
    ]
    attributes = (
        events.filter(all_not_null("uid"))
        .groupBy("uid", *_USER_ATTRIBUTES)
        .agg(F.max("event_time").alias("last_time"))
        .groupBy("uid")
        .agg(*latest_values)
    )
    activity = lifetime_counts(events, "videos_finished", "order_count")
    store.commit([replace(PROFILES, attributes.join(activity, "uid"))])
    return store.read(PROFILES)


def user_state_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's school level and VIP status.

    This supports point-in-time lookups of user state. A period runs from ``valid_from`` (inclusive)
    to ``valid_to`` (exclusive), which is null for the current period. Conflicting events in the
    same second are resolved in favor of the higher level, then VIP status.
    """
    states = (
        events.filter(all_not_null("uid", "event_time", "level", "is_vip"))
        .groupBy("event_time", "uid")
        .agg(F.max(F.struct("level", "is_vip")).alias("state"))
    )
    changed = ~F.col("state").eqNullSafe(F.col("previous.state"))
    changes = with_previous(
        states, ["uid"], ["event_time"], range_bucket("event_time"), changed
    )
    return number_periods(changes.drop("previous"), "uid", "event_time").selectExpr(
        "uid",
        "period_no",
        "state.*",
        "event_time AS valid_from",
        "next_start AS valid_to",
    )


def user_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's deduplicated events, splitting on gaps longer than ``gap_seconds``.

    Sessions may cross midnight. Each row has ``session_start``, ``session_end``, ``event_count``,
    ``video_starts`` and an ``ordered`` flag for whether the user completed an order.
    """
    # Events at most one gap apart always share a session, so pre-aggregate them without sorting.
    time_buckets = (
        events.filter(all_not_null(*EVENT_KEY_COLUMNS))
        .select(*EVENT_KEY_COLUMNS)
        .distinct()
        .groupBy("uid", floor_to(F.col("event_time"), gap_seconds + 1).alias("slot"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("event_count"),
            F.count_if(is_video_start()).alias("video_starts"),
            F.count_if(is_order_complete()).alias("orders"),
        )
        .drop("slot")
    )
    return merge_spans(
        time_buckets, "uid", gap_seconds, longest=gap_seconds
    ).selectExpr(
        "uid",
        "first_time AS session_start",
        "last_time AS session_end",
        "event_count",
        "video_starts",
        "orders > 0 AS ordered",
    )


def version_changes(events: DataFrame) -> DataFrame:
    """Count transitions between app versions on each OS.

    Includes downgrades, which may indicate a bad release. Each transition has counts of
    ``changes`` and distinct ``users``, and the ``first_time`` and ``last_time`` it occurred.
    """
    columns = ("uid", "os", "event_time", "version")
    version_events = events.filter(all_not_null(*columns)).select(*columns).distinct()
    order_by = ["event_time", "version"]
    changed = F.col("version") != F.col("previous.version")
    return (
        with_previous(
            version_events, ["uid", "os"], order_by, range_bucket("event_time"), changed
        )
        .groupBy(
            "os",
            F.expr("previous.version AS from_version"),
            F.expr("version AS to_version"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("uid").alias("users"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )

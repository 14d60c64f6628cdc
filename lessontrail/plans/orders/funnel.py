"""Video-to-purchase conversion funnel and last-touch order attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import SECONDS_PER_DAY
from lessontrail.functions.events import (
    is_order_complete,
    is_video_complete,
    is_order_page_view,
    all_not_null,
    is_video_start,
)
from lessontrail.operators.sequences import (
    count_completed_stages,
    range_bucket,
    with_running_max,
)
from lessontrail.sources.scratch import materialize


def order_funnel(events: DataFrame) -> DataFrame:
    """Count the daily users who start a video, finish one, open the order page and pay.

    This shows where users drop off. A user counts toward a stage only if they completed the
    earlier stages in order on the same day; events in the same second are treated as in order.
    """
    stages = {
        "started": is_video_start(),
        "finished": is_video_complete(),
        "saw_order_page": is_order_page_view(),
        "paid": is_order_complete(),
    }
    stage = F.coalesce(
        *[F.when(condition, index) for index, condition in enumerate(stages.values())]
    )
    steps = events.select("uid", "dt", "event_time", stage.alias("stage"))
    stage_counts = [
        F.count_if(F.col("done") > index).alias(name)
        for index, name in enumerate(stages)
    ]
    return (
        count_completed_stages(
            steps.filter(all_not_null("uid", "event_time", "stage")),
            ["uid", "dt"],
            len(stages),
        )
        .groupBy("dt")
        .agg(*stage_counts)
        .filter("started > 0")
    )


def attribute_orders_to_videos(
    events: DataFrame, lookback_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Attribute each order to the buyer's last completed video, to show which lessons convert.

    ``video_id`` and ``seconds_before`` are null if no video was completed in the lookback window.
    The latest video is forward-filled along a per-user timeline of orders and completions, which
    avoids joining each order to every earlier video.
    """
    completed_video_id = F.when(is_video_complete(), F.col("video_id"))
    timeline = materialize(
        events.filter(
            all_not_null("uid", "event_time")
            & (is_order_complete() | is_video_complete())
        )
        .groupBy("event_time", "uid")
        .agg(
            F.min(completed_video_id).alias("video_id"),
            any_match(is_order_complete()).alias("ordered"),
        )
    )
    completion = F.when(all_not_null("video_id"), F.struct("event_time", "video_id"))
    seconds_before = F.try_subtract("event_time", "running.event_time")
    within_lookback = seconds_before <= lookback_seconds
    return (
        with_running_max(
            timeline, ["uid"], ["event_time"], range_bucket("event_time"), completion
        )
        .filter("ordered")
        .select(
            "uid",
            F.col("event_time").alias("order_time"),
            F.when(within_lookback, F.col("running.video_id")).alias("video_id"),
            F.when(within_lookback, seconds_before).alias("seconds_before"),
        )
    )

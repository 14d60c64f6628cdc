"""Registry of the jobs, snapshot queries and result tables exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lessontrail.plans.accounts import anomalies, links
from lessontrail.plans.accounts import queries as account_queries
from lessontrail.plans.audience import acquisition, activity, provinces, sketches, users
from lessontrail.plans.audience import queries as audience_queries
from lessontrail.plans.broker import backlog, delivery, offsets
from lessontrail.plans.broker import queries as broker_queries
from lessontrail.plans.ingest import day_files, history, logs, nightly, recovery
from lessontrail.plans.ingest import queries as ingest_queries
from lessontrail.plans.learning import courses, feedback, paths, viewings
from lessontrail.plans.learning import queries as learning_queries
from lessontrail.plans.models import forecast, outlook, recommendations, segments
from lessontrail.plans.models import queries as model_queries
from lessontrail.plans.orders import abnormal, funnel, members, regional
from lessontrail.plans.orders import queries as order_queries
from lessontrail.plans.upkeep import erasure, quality, repairs, retention
from lessontrail.plans.upkeep import queries as upkeep_queries
from lessontrail.sources import results
from lessontrail.sources.store import FolderStore, ResultStore, Table, replace
from lessontrail.sources.tables import create_small_df
from lessontrail.streaming import (
    daily_reports,
    health,
    ledger,
    loading,
    order_counts,
    order_pages,
    timelines,
)
from lessontrail.streaming import queries as streaming_queries


def read_result(store: ResultStore, table: Table) -> DataFrame:
    """Show or export a result table."""
    return store.read(table)


def import_result(rows: DataFrame, store: ResultStore, table: Table) -> None:
    """Overwrite a result table with the given rows, for example to seed the offset ledger."""
    store.commit([replace(table, rows)])


def list_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """List superseded versions left in a folder store by earlier runs, for manual cleanup."""
    return create_small_df(
        spark, "folder string", zip(FolderStore(spark, folder).superseded())
    )


JOBS: tuple[Callable, ...] = (
    logs.clean_log,
    logs.quarantine_bad_lines,
    logs.load_files_strictly,
    logs.merge_log,
    recovery.recover_damaged_lines,
    nightly.run_nightly,
    day_files.load_day_files,
    day_files.export_day_files,
    history.consolidate_event_history,
    repairs.mask_stored_phones,
    repairs.refile_event_days,
    repairs.dedup_event_table,
    repairs.compact_event_days,
    erasure.erase_users,
    retention.roll_up_expired_days,
    quality.profile_fields,
    quality.repair_needs_by_day,
    activity.active_users_by_os_version,
    activity.active_users_cube,
    activity.rolling_active_users,
    provinces.region_daily_activity,
    provinces.resolve_addresses,
    provinces.unresolved_networks,
    acquisition.new_users_by_channel,
    acquisition.new_users_from_first_seen,
    acquisition.new_users_by_channel_daily,
    acquisition.merge_first_seen,
    acquisition.channel_retention,
    acquisition.weekly_growth_accounting,
    acquisition.channel_conversion,
    users.build_user_profiles,
    users.user_state_history,
    users.user_sessions,
    users.version_changes,
    sketches.store_user_sketches,
    sketches.estimate_active_users,
    sketches.estimate_channel_overlap,
    sketches.find_heavy_addresses,
    feedback.study_feedback,
    feedback.study_feedback_by_video,
    feedback.top_videos_by_level,
    feedback.study_streaks,
    viewings.video_viewings,
    viewings.video_drop_off_curve,
    viewings.watch_time_quantiles,
    viewings.daily_study_time,
    viewings.peak_concurrent_viewings,
    paths.video_path_rank,
    paths.video_order_reach,
    paths.related_videos,
    courses.quiz_completion_by_video,
    courses.course_progress,
    courses.course_survival,
    courses.audit_video_lengths,
    regional.backfill_order_counts,
    regional.region_order_spikes,
    regional.audit_recency_rule,
    abnormal.backfill_flagged_users,
    abnormal.order_page_episodes,
    abnormal.release_flagged_users,
    members.add_buyers_to_members,
    members.vip_flag_mismatches,
    funnel.order_funnel,
    funnel.attribute_orders_to_videos,
    links.group_linked_accounts,
    links.hops_from_flagged_users,
    anomalies.score_abnormal_users,
    offsets.plan_resumption,
    offsets.offset_gaps,
    backlog.archive_topic_backlog,
    delivery.arrival_delay_by_day,
    delivery.find_wrong_clocks,
    delivery.reconcile_log_and_stream,
    outlook.train_order_model,
    outlook.train_churn_model,
    outlook.predict_orders,
    outlook.predict_churn,
    segments.build_segments,
    segments.assign_segments,
    recommendations.recommend_videos,
    forecast.forecast_channel_users,
    order_counts.start_order_counts,
    order_counts.start_expiring_order_counts,
    order_pages.start_flagging_users,
    order_pages.start_order_page_bursts,
    order_pages.start_order_hits_per_trigger,
    ledger.start_offset_ledger,
    health.start_feed_health,
    daily_reports.start_active_users,
    daily_reports.start_study_feedback,
    daily_reports.start_new_users,
    loading.start_cleaning_events,
    loading.start_loading_log_files,
    timelines.start_user_sessions,
    timelines.finish_user_sessions,
    timelines.start_unpaid_order_pages,
    timelines.finish_unpaid_order_pages,
    read_result,
    import_result,
    list_superseded,
)

QUERY_MODULES = (
    ingest_queries,
    upkeep_queries,
    audience_queries,
    learning_queries,
    order_queries,
    account_queries,
    broker_queries,
    model_queries,
    streaming_queries,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

RESULT_TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        results.ORDER_COUNTS,
        results.FLAGGED_USERS,
        results.MEMBERS,
        results.OFFSET_LEDGER,
        logs.FILE_VERDICTS,
        acquisition.FIRST_SEEN,
        users.PROFILES,
        ledger.BATCH_RANGES,
        order_counts.UNCOUNTED_ORDERS,
        order_pages.BURSTS,
        order_pages.TRIGGER_HITS,
        health.FEED_HEALTH,
        daily_reports.ACTIVE_USERS,
        daily_reports.STUDY_FEEDBACK,
        daily_reports.NEW_USERS,
        loading.UPLOADS,
    )
}

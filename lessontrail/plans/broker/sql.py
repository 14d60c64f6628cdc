"""DuckDB reference queries for the topic audits, run against the snapshot tables."""

from lessontrail.plans.sql_fragments import (
    ARRIVAL_SECONDS,
    TOPIC_MESSAGES,
    day_of,
    valid,
)

RESUME_OFFSETS_AND_LAG = f"""
SELECT consumer, part_id, greatest(next_offset, min(msg_offset)) AS start_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS lag_messages,
    CASE WHEN next_offset IS NULL THEN 'missing' WHEN next_offset < min(msg_offset) THEN 'expired'
        WHEN next_offset > end_offset THEN 'ahead' ELSE 'ok' END AS status
FROM {TOPIC_MESSAGES}
JOIN (SELECT DISTINCT topic, consumer FROM topic_offsets) USING (topic)
LEFT JOIN topic_offsets USING (consumer, topic, part_id)
GROUP BY consumer, part_id, next_offset
"""

OFFSET_GAPS = f"""
SELECT topic, part_id, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing_offsets,
    lag({ARRIVAL_SECONDS}) OVER w AS before_time, {ARRIVAL_SECONDS} AS after_time
FROM behavior_messages WINDOW w AS (PARTITION BY topic, part_id ORDER BY msg_offset)
QUALIFY missing_offsets > 0
"""

ARRIVAL_DELAY_BY_DAY = f"""
SELECT arrival_dt, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (dt < arrival_dt) AS past_day,
    list(delay ORDER BY delay)[(50 * messages + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay)[(95 * messages + 99) // 100] AS p95_delay,
    list(delay ORDER BY delay)[(99 * messages + 99) // 100] AS p99_delay
FROM (
    SELECT dt, {day_of("arrival")} AS arrival_dt, arrival - event_time AS delay
    FROM {valid(TOPIC_MESSAGES)})
GROUP BY arrival_dt
"""

RECONCILE_LOG_AND_STREAM = f"""
SELECT dt, count(*) FILTER (logged AND sent) AS in_both, count(*) FILTER (sent IS NULL) AS log_only,
    count(*) FILTER (logged IS NULL) AS stream_only,
    count(*) FILTER (sent IS NULL AND event_key = 'completeOrder') AS orders_missed
FROM (SELECT DISTINCT uid, event_key, event_time, dt, true AS logged FROM {valid("behavior_log")})
FULL JOIN (
    SELECT DISTINCT uid, event_key, event_time, dt, true AS sent FROM {valid(TOPIC_MESSAGES)}
) USING (uid, event_key, event_time, dt)
GROUP BY dt
"""

WRONG_DEVICE_CLOCKS = f"""
SELECT uid, os, count(*) AS messages, count(*) FILTER (agrees) AS agreeing, clock_offset
FROM (
    SELECT uid, os, arrival,
        -quantile_disc(arrival - event_time, 0.5) OVER (PARTITION BY uid, os) AS clock_offset,
        abs(event_time - arrival - clock_offset) <= 120 AS agrees
    FROM {valid(TOPIC_MESSAGES)})
WHERE abs(clock_offset) > 120 GROUP BY uid, os, clock_offset
HAVING 2 * agreeing > messages
    AND (clock_offset > 0 OR max(arrival) FILTER (agrees) - min(arrival) FILTER (agrees) > 120)
"""

ARCHIVE_TOPIC_BACKLOG = f"""
WITH ledger AS (FROM topic_offsets WHERE topic = 'user_behavior')
SELECT part_id, msg_offset, epoch_us(append_time) AS append_micros,
    {day_of("arrival")} AS arrival_dt, line, count(*)::INT AS pending_consumers
FROM {TOPIC_MESSAGES} CROSS JOIN (SELECT DISTINCT consumer FROM ledger)
    LEFT JOIN ledger USING (consumer, part_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset GROUP BY ALL
"""

"""DuckDB SQL that computes each streaming query's expected final result from the snapshot tables."""

from lessontrail.plans.sql_fragments import (
    ARRIVAL_SECONDS,
    DATE,
    FIELDS,
    IS_FINISHED,
    MASKED_PHONE,
    NOT_A_MEMBER,
    TOPIC_MESSAGES,
    geolocate_sql,
    parse_lines_sql,
    sessions,
    valid,
)


def _unconsumed_messages_sql(consumer: str) -> str:
    return f"""(
    SELECT * FROM {TOPIC_MESSAGES} AS message WHERE NOT EXISTS (
        SELECT 1 FROM topic_offsets WHERE consumer = '{consumer}' AND topic = message.topic
            AND part_id = message.part_id AND next_offset > msg_offset))"""


def _complete_lines_sql(messages: str, event_key: str) -> str:
    return f"""(
    SELECT * FROM {parse_lines_sql(messages)} WHERE field_count = 17 AND event_key = '{event_key}')"""


_EVENTS = valid(TOPIC_MESSAGES)
_TIMELY_EVENTS = (
    f"(SELECT * FROM {_EVENTS} WHERE abs(arrival - event_time::HUGEINT) <= 3600)"
)

STREAM_VIP_INCREMENT = f"""
WITH counted AS (
    SELECT province, dt, count(*) AS cnt
    FROM {geolocate_sql(_complete_lines_sql(_unconsumed_messages_sql("vip_increment"), "completeOrder"))}
    WHERE DATE '2019-04-30' - {DATE} BETWEEN 0 AND 12 GROUP BY ALL)
SELECT * FROM counted
UNION ALL
SELECT province, dt, cnt FROM vip_increment_analysis ANTI JOIN counted USING (province, dt)
"""

STREAM_VIP_INCREMENT_EXPIRING = f"""
SELECT province, dt, count(*) AS cnt FROM {geolocate_sql(_complete_lines_sql(TOPIC_MESSAGES, "completeOrder"))}
WHERE dt IS NOT NULL
    AND (arrival + 28800) // 86400 - (event_time::HUGEINT + 28800) // 86400 BETWEEN 0 AND 12
GROUP BY ALL
"""

STREAM_ABNORMAL_ORDER_USERS = f"""
SELECT uid, bool_and(added) AS added
FROM (
    SELECT uid, false AS added FROM unpayment_record
    UNION ALL
    SELECT uid, true FROM {_complete_lines_sql(_unconsumed_messages_sql("abnormal_orders"), "enterOrderPage")}
    WHERE {NOT_A_MEMBER} GROUP BY uid, arrival // 5 HAVING count(*) >= 3)
GROUP BY uid
"""

STREAM_ORDER_PAGE_BURSTS = f"""
SELECT uid, event_time // 5 * 5 AS window_start, count(DISTINCT event_time) AS hits
FROM {_complete_lines_sql(TOPIC_MESSAGES, "enterOrderPage")} WHERE dt IS NOT NULL AND {NOT_A_MEMBER}
GROUP BY ALL HAVING hits >= 3
"""

STREAM_OFFSET_LEDGER = f"""
SELECT consumer, topic, part_id, max(next_offset) AS next_offset, sum(taken)::BIGINT AS consumed
FROM (
    SELECT consumer, topic, part_id, next_offset, 0 AS taken FROM topic_offsets
    UNION ALL
    SELECT 'abnormal_orders', topic, part_id, msg_offset + 1, 1
    FROM {_unconsumed_messages_sql("abnormal_orders")})
GROUP BY consumer, topic, part_id
"""

STREAM_FEED_HEALTH = f"""
SELECT topic, part_id, {ARRIVAL_SECONDS} // 3600 * 3600 AS hour_start, min(msg_offset) AS from_offset,
    max(msg_offset) + 1 AS until_offset, count(*) AS messages,
    count(*) FILTER (NOT valid) AS invalid_messages, invalid_messages / messages AS invalid_share
FROM {parse_lines_sql("behavior_messages")} GROUP BY topic, part_id, hour_start
"""

STREAM_ACTIVE_USERS_BY_OS_VERSION = f"""
SELECT dt, os, version, count(DISTINCT uid) AS active_users FROM {_EVENTS} GROUP BY ALL
"""

STREAM_STUDY_FEEDBACK = f"""
SELECT dt, count(*) FILTER (started) AS watch_video_count,
    count(*) FILTER (finished) AS complete_video_count,
    count(*) FILTER (started AND finished) AS both_count
FROM (
    SELECT dt, bool_or(event_key = 'startVideo') AS started, bool_or({IS_FINISHED}) AS finished
    FROM {_EVENTS} WHERE event_key IN ('startVideo', 'endVideo') GROUP BY dt, uid)
GROUP BY dt
"""

STREAM_NEW_USERS_BY_CHANNEL = f"""
SELECT dt, channel, count(DISTINCT uid) AS new_users
FROM (
    SELECT * FROM {_EVENTS} ANTI JOIN user_behavior USING (uid)
    QUALIFY dt = min(dt) OVER (PARTITION BY uid))
GROUP BY ALL
"""

STREAM_CLEAN_EVENTS = f"""
SELECT * REPLACE ({MASKED_PHONE} AS phone) FROM (
    SELECT {FIELDS}, dt FROM {_EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY uid, event_key, event_time ORDER BY append_time, part_id, msg_offset) = 1)
"""

STREAM_LOG_FILES = f"""
SELECT upload_dt, dt, count(*) AS valid_lines, count(*) FILTER (copy_no = 1) AS new_events
FROM (
    SELECT upload_dt, dt,
        row_number() OVER (PARTITION BY uid, event_key, event_time ORDER BY upload_dt) AS copy_no
    FROM {valid("behavior_log")})
GROUP BY ALL
"""

STREAM_USER_SESSIONS = f"""
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count
FROM {sessions(_TIMELY_EVENTS)} GROUP BY uid, session_no
"""

STREAM_UNPAID_ORDER_PAGES = f"""
WITH timely AS {_TIMELY_EVENTS}
SELECT DISTINCT uid, event_time AS page_time, event_time + 1800 AS deadline
FROM timely AS visit
WHERE event_key = 'enterOrderPage' AND NOT EXISTS (
    SELECT 1 FROM timely WHERE event_key = 'completeOrder' AND uid = visit.uid
        AND event_time BETWEEN visit.event_time AND visit.event_time + 1800)
"""

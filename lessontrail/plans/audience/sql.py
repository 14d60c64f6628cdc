"""Reference DuckDB SQL for the exact audience queries, run against the snapshot tables."""

from lessontrail.plans.sql_fragments import DATE, IS_FINISHED, geolocate_sql, sessions

ACTIVE_USERS_BY_OS_VERSION = """
SELECT os, version, count(DISTINCT uid) AS active_users
FROM user_behavior WHERE dt = '20190413' GROUP BY ALL
"""

NEW_USERS_BY_CHANNEL = """
SELECT channel, count(DISTINCT uid) AS new_users
FROM user_behavior AS today
WHERE dt = '20190413' AND NOT EXISTS (
    SELECT 1 FROM user_behavior AS past WHERE past.uid = today.uid AND past.dt < today.dt)
GROUP BY ALL
"""

ACTIVE_USERS_CUBE = """
SELECT dt, grouping(os, version, channel)::INT AS rolled_up, os, version, channel,
    count(DISTINCT uid) AS active_users,
    count(DISTINCT uid) FILTER (is_vip = 1) AS vip_active_users
FROM user_behavior WHERE uid IS NOT NULL GROUP BY dt, CUBE (os, version, channel)
"""

ROLLING_ACTIVE_USERS = f"""
WITH visits AS (
    SELECT DISTINCT uid, dt, {DATE} AS date FROM user_behavior
    WHERE uid IS NOT NULL AND {DATE} IS NOT NULL)
SELECT days.dt, count(DISTINCT uid) FILTER (visits.date = days.date) AS day_users,
    count(DISTINCT uid) FILTER (visits.date > days.date - 7) AS week_users,
    count(DISTINCT uid) AS month_users, day_users / month_users AS stickiness
FROM (SELECT DISTINCT dt, date FROM visits) AS days
JOIN visits ON visits.date BETWEEN days.date - 29 AND days.date
GROUP BY days.dt
"""

REGION_DAILY_ACTIVITY = f"""
SELECT dt, province, count(DISTINCT uid) AS active_users,
    count(DISTINCT uid) FILTER (event_key = 'startVideo') AS video_users,
    count(DISTINCT uid) FILTER (event_key = 'completeOrder') AS buyers
FROM {geolocate_sql("user_behavior")} WHERE uid IS NOT NULL GROUP BY ALL
"""

IP_REGION_LOOKUP = f"""
SELECT ip, ip_number, range_lo, province AS region, count(*) AS event_rows
FROM {geolocate_sql("user_behavior")} GROUP BY ALL
"""

NEW_USERS_BY_CHANNEL_DAILY = """
SELECT *, (sum(new_users) OVER (PARTITION BY channel ORDER BY dt))::BIGINT AS total_new_users
FROM (
    SELECT dt, channel, count(DISTINCT uid) AS new_users
    FROM user_behavior
    JOIN (SELECT uid, min(dt) AS dt FROM user_behavior GROUP BY uid) USING (uid, dt)
    GROUP BY ALL)
"""

FIRST_SEEN_USERS = """
SELECT uid, dt AS first_dt, channel AS first_channel, max(dt) OVER (PARTITION BY uid) AS last_dt
FROM user_behavior WHERE uid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY dt, event_time NULLS LAST, channel NULLS LAST) = 1
"""

_RETENTION_COLUMNS = ", ".join(f"""CASE WHEN cohort.date + {days} <= DATE '2019-04-14'
        THEN count(DISTINCT uid) FILTER (visits.date = cohort.date + {days})
        END AS back_day_{days}""" for days in (1, 7, 30))

CHANNEL_RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT uid, channel, dt, {DATE} AS date FROM user_behavior
    WHERE uid IS NOT NULL AND {DATE} <= DATE '2019-04-14'),
cohort AS (SELECT * FROM visits QUALIFY dt = min(dt) OVER (PARTITION BY uid))
SELECT cohort.dt AS cohort_dt, cohort.channel, count(DISTINCT uid) AS cohort_users, {_RETENTION_COLUMNS}
FROM cohort JOIN visits USING (uid) GROUP BY cohort.dt, cohort.date, cohort.channel
"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH weeks AS (
    SELECT DISTINCT uid, date_trunc('week', {DATE})::DATE AS week FROM user_behavior
    WHERE uid IS NOT NULL AND {DATE} IS NOT NULL),
kinds AS (
    SELECT week, week = min(week) OVER (PARTITION BY uid) AS is_new,
        EXISTS (SELECT 1 FROM weeks WHERE uid = own.uid AND week = own.week - 7) AS retained,
        EXISTS (SELECT 1 FROM weeks WHERE uid = own.uid AND week = own.week + 7) AS stays
    FROM weeks AS own)
SELECT strftime(week, '%Y%m%d') AS week_dt, count(*) AS active_users,
    count(*) FILTER (is_new) AS new_users, count(*) FILTER (retained) AS retained_users,
    count(*) FILTER (NOT is_new AND NOT retained) AS returned_users,
    (SELECT count(*) FROM kinds WHERE week = own.week - 7 AND NOT stays) AS lost_users
FROM kinds AS own GROUP BY week
"""

CHANNEL_CONVERSION = """
WITH arrivals AS (
    SELECT channel, min(event_time) FILTER (event_key = 'completeOrder') OVER (PARTITION BY uid)
        - event_time AS wait
    FROM user_behavior WHERE uid IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY event_time, channel NULLS LAST) = 1)
SELECT channel, count(*) AS users, count(wait) AS buyers, buyers / users AS buyer_rate,
    count(*) FILTER (wait <= 604800) AS week_buyers,
    list(wait ORDER BY wait NULLS LAST)[(buyers + 1) // 2] AS median_wait
FROM arrivals GROUP BY channel
"""

_LATEST_ATTRIBUTES = ", ".join(
    f"""first({name} ORDER BY event_time DESC NULLS LAST, {name} DESC)
        FILTER ({name} IS NOT NULL) AS {name}"""
    for name in ("username", "gender", "level", "is_vip", "os", "version")
)

USER_PROFILES = f"""
SELECT uid, {_LATEST_ATTRIBUTES}, count(DISTINCT dt) AS active_days,
    count(DISTINCT video_id) FILTER ({IS_FINISHED}) AS videos_finished,
    count(DISTINCT event_time) FILTER (event_key = 'completeOrder') AS order_count
FROM user_behavior WHERE uid IS NOT NULL GROUP BY uid
"""

USER_STATE_HISTORY = """
WITH states AS (
    SELECT uid, event_time, level, is_vip FROM user_behavior
    WHERE uid IS NOT NULL AND event_time IS NOT NULL AND level IS NOT NULL AND is_vip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, event_time ORDER BY level DESC, is_vip DESC) = 1),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY uid ORDER BY event_time)
    QUALIFY level IS DISTINCT FROM lag(level) OVER w OR is_vip != lag(is_vip) OVER w)
SELECT uid, (row_number() OVER w)::INT AS period_no, level, is_vip, event_time AS valid_from,
    lead(event_time) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY uid ORDER BY event_time)
"""

USER_SESSIONS = f"""
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(*) FILTER (event_key = 'startVideo') AS video_starts,
    bool_or(event_key = 'completeOrder') AS ordered
FROM {sessions("user_behavior")} GROUP BY uid, session_no
"""

VERSION_CHANGES = """
SELECT os, from_version, version AS to_version, count(*) AS changes, count(DISTINCT uid) AS users,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM (
    SELECT *, lag(version) OVER (PARTITION BY uid, os ORDER BY event_time, version) AS from_version
    FROM (SELECT DISTINCT uid, os, event_time, version FROM user_behavior)
    WHERE uid IS NOT NULL AND os IS NOT NULL AND event_time IS NOT NULL AND version IS NOT NULL)
WHERE from_version != version GROUP BY ALL
"""

NEW_USERS_FROM_FIRST_SEEN = NEW_USERS_BY_CHANNEL

UNRESOLVED_NETWORKS = f"""
SELECT concat_ws('.', ip_number // 16777216, ip_number // 65536 % 256, ip_number // 256 % 256,
        '0/24') AS network,
    count(DISTINCT ip_number) AS addresses, count(*) AS event_rows,
    count(*) FILTER (event_key = 'completeOrder') AS order_rows
FROM {geolocate_sql("user_behavior")} WHERE ip_number IS NOT NULL AND province = '未知' GROUP BY network
"""

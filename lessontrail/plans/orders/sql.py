"""Reference DuckDB SQL for the order and membership queries, run against the snapshot tables."""

from lessontrail.plans.sql_fragments import (
    DATE,
    IS_FINISHED,
    NOT_A_MEMBER,
    geolocate_sql,
    valid,
)

_ORDER_COUNTS = f"""(
SELECT province, dt, count(*) AS cnt
FROM (
    SELECT DISTINCT province, dt, uid, event_time FROM {geolocate_sql("user_behavior")}
    WHERE event_key = 'completeOrder')
GROUP BY ALL)"""

_HITS = f"""(
SELECT DISTINCT uid, event_time FROM user_behavior
WHERE event_key = 'enterOrderPage' AND uid IS NOT NULL AND event_time IS NOT NULL
    AND {NOT_A_MEMBER})"""

_MEMBERS = "(SELECT DISTINCT uid, true AS listed FROM vip_users WHERE uid IS NOT NULL)"

VIP_INCREMENT_BACKFILL = f"""
SELECT *, true AS recounted FROM {_ORDER_COUNTS}
UNION ALL
SELECT province, dt, cnt, false FROM vip_increment_analysis
WHERE dt NOT IN (SELECT dt FROM user_behavior)
"""

REGION_ORDER_SPIKES = f"""
WITH days AS (SELECT *, {DATE} AS date FROM {_ORDER_COUNTS} WHERE {DATE} IS NOT NULL)
SELECT *, cnt >= 5 AND 7 * cnt >= 3 * prior_week AS spike
FROM (
    SELECT province, dt, cnt, (
        SELECT coalesce(sum(cnt), 0)::BIGINT FROM days
        WHERE province = own.province AND date BETWEEN own.date - 7 AND own.date - 1) AS prior_week
    FROM days AS own)
"""

RECENCY_RULE_AUDIT = f"""
WITH days AS (
    SELECT dt, count(*) FILTER (event_key = 'completeOrder') AS order_rows, {DATE} AS date,
        date_diff('month', date, DATE '2019-04-13') AS m, 13 - day(date) AS d
    FROM user_behavior WHERE {DATE} IS NOT NULL GROUP BY dt)
SELECT dt, order_rows, (DATE '2019-04-13' - date)::INT AS elapsed_days,
    elapsed_days BETWEEN 0 AND 12 AS recent,
    (CASE WHEN m > 0 AND d < 0 THEN DATE '2019-04-13' - (date + to_months((m - 1)::INT))::DATE
        WHEN m < 0 AND d > 0 THEN d - 30 ELSE d END)::INT AS period_days,
    period_days <= 12 AS recent_by_period
FROM days
"""

ABNORMAL_ORDER_USERS_BACKFILL = f"""
SELECT *, uid IN (SELECT uid FROM unpayment_record) AS already_flagged
FROM (
    SELECT uid, event_time - (event_time % 5 + 5) % 5 AS window_start, count(*) AS hits
    FROM {_HITS} GROUP BY ALL HAVING count(*) >= 3)
"""

ORDER_PAGE_EPISODES = f"""
WITH bursts AS (
    SELECT uid, row_number() OVER w AS hit_no, event_time, lead(event_time, 2) OVER w AS third_time
    FROM {_HITS} WINDOW w AS (PARTITION BY uid ORDER BY event_time)
    QUALIFY third_time::HUGEINT - event_time <= 4),
episodes AS (
    SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY hit_no) AS episode_no
    FROM (
        SELECT *, coalesce(hit_no - lag(hit_no) OVER (PARTITION BY uid ORDER BY hit_no) > 2,
            true)::INT AS opens
        FROM bursts))
SELECT uid, min(event_time) AS first_time, max(third_time) AS last_time,
    max(hit_no) - min(hit_no) + 3 AS hits
FROM episodes GROUP BY uid, episode_no
"""

RELEASE_FLAGGED_USERS = f"""
SELECT uid,
    CASE WHEN listed THEN 'member'
        WHEN last_order_time IS NOT NULL
            AND (last_page_time IS NULL OR last_page_time <= last_order_time) THEN 'paid'
        ELSE 'kept' END AS status,
    last_page_time, last_order_time
FROM unpayment_record
LEFT JOIN {_MEMBERS} USING (uid)
LEFT JOIN (
    SELECT uid, max(event_time) FILTER (event_key = 'enterOrderPage') AS last_page_time,
        max(event_time) FILTER (event_key = 'completeOrder') AS last_order_time
    FROM user_behavior GROUP BY uid) USING (uid)
"""

UPSERT_VIP_USERS = f"""
SELECT uid, listed IS NULL AS added, coalesce(orders, 0) AS new_orders, first_order_time
FROM {_MEMBERS}
FULL JOIN (
    SELECT uid, count(DISTINCT event_time) AS orders, min(event_time) AS first_order_time
    FROM {valid("behavior_log")} WHERE event_key = 'completeOrder' AND uid != '' GROUP BY uid
) USING (uid)
"""

VIP_FLAG_MISMATCHES = f"""
WITH latest AS (
    SELECT uid, is_vip, event_time AS last_time FROM user_behavior
    WHERE uid IS NOT NULL AND event_time IS NOT NULL AND is_vip IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY event_time DESC, is_vip DESC) = 1)
SELECT uid,
    CASE WHEN is_vip = 1 AND listed IS NULL THEN 'not_listed'
        WHEN is_vip = 0 AND listed THEN 'flag_off'
        WHEN is_vip IS NULL THEN 'never_seen' END AS problem,
    last_time
FROM latest FULL JOIN {_MEMBERS} USING (uid) WHERE problem IS NOT NULL
"""

ORDER_FUNNEL = f"""
WITH timed AS (SELECT * FROM user_behavior WHERE uid IS NOT NULL AND event_time IS NOT NULL),
stage_1 AS (SELECT dt, uid, event_time FROM timed WHERE event_key = 'startVideo'),
stage_2 AS (
    SELECT dt, uid, event_time FROM timed WHERE {IS_FINISHED} AND event_time >= ANY (
        SELECT event_time FROM stage_1 WHERE uid = timed.uid AND dt = timed.dt)),
stage_3 AS (
    SELECT dt, uid, event_time FROM timed WHERE event_key = 'enterOrderPage' AND event_time >= ANY (
        SELECT event_time FROM stage_2 WHERE uid = timed.uid AND dt = timed.dt)),
stage_4 AS (
    SELECT dt, uid, event_time FROM timed WHERE event_key = 'completeOrder' AND event_time >= ANY (
        SELECT event_time FROM stage_3 WHERE uid = timed.uid AND dt = timed.dt))
SELECT dt, count(DISTINCT uid) AS started,
    (SELECT count(DISTINCT uid) FROM stage_2 WHERE dt = stage_1.dt) AS finished,
    (SELECT count(DISTINCT uid) FROM stage_3 WHERE dt = stage_1.dt) AS saw_order_page,
    (SELECT count(DISTINCT uid) FROM stage_4 WHERE dt = stage_1.dt) AS paid
FROM stage_1 GROUP BY dt
"""

ORDER_VIDEO_ATTRIBUTION = f"""
SELECT paid.uid, order_time, video_id, order_time - event_time AS seconds_before
FROM (
    SELECT DISTINCT uid, event_time AS order_time FROM user_behavior
    WHERE event_key = 'completeOrder' AND uid IS NOT NULL AND event_time IS NOT NULL) AS paid
LEFT JOIN (SELECT * FROM user_behavior WHERE {IS_FINISHED} AND video_id IS NOT NULL) AS watched
    ON watched.uid = paid.uid AND order_time::HUGEINT - event_time BETWEEN 0 AND 604800
QUALIFY row_number() OVER (PARTITION BY paid.uid, order_time ORDER BY event_time DESC, video_id) = 1
"""

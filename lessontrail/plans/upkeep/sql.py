"""DuckDB SQL equivalents of the maintenance queries, run against the snapshot's tables."""

from lessontrail.plans.sql_fragments import (
    DATE,
    FIELDS,
    IS_FINISHED,
    MASKED_PHONE,
    day_of,
)

MASK_STORED_PHONES = f"""
SELECT dt, uid, event_key, event_time, {MASKED_PHONE} AS phone
FROM user_behavior WHERE {MASKED_PHONE} != phone
"""

REFILE_EVENT_DAYS = f"""
SELECT old_dt, new_dt, count(*) AS event_rows, old_dt != new_dt AS moved
FROM (
    SELECT dt AS old_dt, CASE WHEN event_time BETWEEN 0 AND 9999999999
        THEN {day_of("event_time")} ELSE dt END AS new_dt
    FROM user_behavior)
GROUP BY old_dt, new_dt
"""

_NULLS_FIRST = ", ".join(f"{name} NULLS FIRST" for name in FIELDS.split(","))

DEDUP_BEHAVIOR_TABLE = f"""
SELECT *, count(*) OVER (PARTITION BY uid, event_key, event_time) AS copies
FROM user_behavior WHERE uid IS NOT NULL AND event_key IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid, event_key, event_time ORDER BY {_NULLS_FIRST}, dt) = 1
UNION ALL
SELECT {FIELDS}, dt, count(*)
FROM user_behavior WHERE uid IS NULL OR event_key IS NULL OR event_time IS NULL GROUP BY ALL
"""

BEHAVIOR_TABLE_QUALITY = " UNION ALL ".join(f"""
    SELECT dt, '{name}' AS field_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
        count(*) FILTER ({name}::TEXT = '') AS empty_rows,
        max(CASE WHEN typeof({name}) = 'VARCHAR' THEN length({name}::TEXT) END)::INT AS max_length
    FROM user_behavior GROUP BY dt""" for name in map(str.strip, FIELDS.split(",")))

REPAIR_NEEDS_BY_DAY = f"""
SELECT dt, count(*) AS total_rows,
    count(*) FILTER (identified) - count(DISTINCT (uid, event_key, event_time)) FILTER (identified)
        AS repeated_rows,
    count(*) FILTER (
        dt != CASE WHEN event_time BETWEEN 0 AND 9999999999 THEN {day_of("event_time")} END)
        AS misfiled_rows,
    count(*) FILTER ({MASKED_PHONE} != phone) AS unmasked_rows,
    count(*) FILTER (NOT identified) AS unidentified_rows
FROM (
    SELECT *, uid IS NOT NULL AND event_key IS NOT NULL AND event_time IS NOT NULL AS identified
    FROM user_behavior)
GROUP BY dt
"""

ERASE_USERS = """
SELECT store, dt, count(erased) AS erased_rows, count(DISTINCT erased) AS erased_users,
    count(*) - erased_rows AS kept_rows, erased_rows > 0 AS rewritten
FROM (
    SELECT 'user_behavior' AS store, dt, uid FROM user_behavior
    UNION ALL SELECT 'event_files', dt, uid FROM event_files
    UNION ALL SELECT 'behavior_log', upload_dt, split_part(line, chr(9), 1) FROM behavior_log
    UNION ALL SELECT 'day_files', file_name, split_part(line, ',', 1) FROM day_files
    UNION ALL SELECT 'vip_users', 'all', uid FROM vip_users
    UNION ALL SELECT 'unpayment_record', 'all', uid FROM unpayment_record)
LEFT JOIN (SELECT DISTINCT uid AS erased FROM erasure_requests WHERE uid != '') ON uid = erased
GROUP BY store, dt
"""

ROLL_UP_EXPIRED_DAYS = f"""
SELECT dt, uid, channel, os, version, count(*) AS event_rows,
    bool_or(event_key = 'startVideo') IS TRUE AS started, bool_or({IS_FINISHED}) IS TRUE AS finished
FROM user_behavior WHERE {DATE} < DATE '2019-03-15' GROUP BY ALL
"""

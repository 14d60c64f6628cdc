"""DuckDB reference queries for the ingest jobs, run against the snapshot tables."""

from lessontrail.plans.sql_fragments import (
    DATE,
    FIELDS,
    IS_FINISHED,
    MASKED_PHONE,
    TOPIC_MESSAGES,
    day_of,
    parse_lines_sql,
    typed_fields,
    valid,
)

_CLEAN_EVENTS = f"""(
SELECT * REPLACE ({MASKED_PHONE} AS phone) FROM (
    SELECT {FIELDS}, dt FROM {valid("behavior_log")}
    QUALIFY row_number() OVER (PARTITION BY uid, event_key, event_time ORDER BY {FIELDS}) = 1))"""

CLEAN_BEHAVIOR_LOG = f"""
SELECT uid, event_key, event_time, dt, concat_ws(',', {FIELDS}) AS line FROM {_CLEAN_EVENTS}
"""

QUARANTINE_BAD_LINES = f"""
WITH bad AS (
    SELECT *, CASE
        WHEN level IS NULL THEN 'level'
        WHEN is_vip IS NULL THEN 'is_vip'
        WHEN video_length IS NULL THEN 'video_length'
        WHEN start_video_time IS NULL THEN 'start_video_time'
        WHEN end_video_time IS NULL THEN 'end_video_time'
        WHEN event_time IS NULL THEN 'event_time' END AS unreadable
    FROM {parse_lines_sql("behavior_log")} WHERE NOT valid)
SELECT log_file, line,
    CASE WHEN field_count != 17 THEN 'field_count'
        WHEN unreadable IS NOT NULL THEN 'bad_number' ELSE 'bad_time' END AS reason,
    field_count,
    CASE WHEN field_count = 17 THEN coalesce(unreadable, 'event_time') END AS bad_field
FROM bad
"""

_RESHAPED_LINES = f"""(
WITH known AS (SELECT uid FROM {valid("behavior_log")})
SELECT log_file, damage, unnest(CASE damage
    WHEN 'joined_lines' THEN [p[:16] || [p[17][:10]]] || CASE
        WHEN NOT regexp_matches(p[17], '^[0-9]{{13}}') OR fits_seconds > fits_milliseconds
            THEN [[p[17][11:]] || p[18:]]
        WHEN fits_milliseconds > fits_seconds THEN [[p[17][14:]] || p[18:]] ELSE [] END
    WHEN 'trailing_tag' THEN [p[:17]] ELSE [p] END) AS pieces
FROM (
    SELECT *, p[17][11:] IN (FROM known) AS fits_seconds,
        p[17][14:] IN (FROM known) AS fits_milliseconds, CASE
        WHEN len(p) = 33 AND regexp_matches(p[17], '^[0-9]{{10}}') THEN 'joined_lines'
        WHEN len(p) = 18 AND regexp_matches(p[18], '^[a-z_]+=') THEN 'trailing_tag'
        ELSE 'number_format' END AS damage
    FROM (SELECT log_file, string_split(rtrim(line, chr(9)), chr(9)) AS p
          FROM {parse_lines_sql("behavior_log")} WHERE NOT valid)))"""

_REPAIRED_LINES = rf"""(
SELECT log_file, damage, array_to_string(list_transform(
    list_transform(pieces, lambda text, place: CASE
        WHEN place IN (4, 5, 12, 13, 14, 17) AND regexp_full_match(text, ' *[+-]?\d+(\.\d+)? *')
        THEN split_part(trim(text), '.', 1) ELSE text END),
    lambda text, place: CASE
        WHEN place IN (13, 14, 17) AND regexp_full_match(text, '\d{{13}}')
        THEN text[:10] ELSE text END), chr(9)) AS line
FROM {_RESHAPED_LINES})"""

RECOVER_DAMAGED_LINES = f"""
SELECT log_file, damage, uid, event_key, event_time FROM {valid(_REPAIRED_LINES)}
"""

STRICT_LOG_FILE_LOAD = f"""
SELECT log_file, count(*) AS total_lines,
    count(*) FILTER (field_count != 17) AS misshapen_lines,
    count(*) FILTER (field_count = 17 AND NOT valid) AS bad_value_lines,
    bad_value_lines = 0 AS accepted,
    CASE WHEN accepted THEN count(DISTINCT (uid, event_key, event_time)) FILTER (valid)
        ELSE 0 END AS loaded_events
FROM {parse_lines_sql("behavior_log")} GROUP BY log_file
"""

MERGE_LOG_INTO_TABLE = f"""
SELECT * FROM {_CLEAN_EVENTS} ANTI JOIN user_behavior USING (uid, event_key, event_time)
"""

NIGHTLY_REPORTS_FROM_LOG = f"""
WITH combined AS (
    SELECT *, min(dt) OVER (PARTITION BY uid) AS first_dt
    FROM (SELECT * FROM user_behavior UNION ALL BY NAME {MERGE_LOG_INTO_TABLE})),
reported AS (
    SELECT * FROM combined
    WHERE uid IS NOT NULL AND {DATE} BETWEEN DATE '2019-04-13' AND DATE '2019-04-30')
SELECT dt, report, channel, os, version, count(DISTINCT uid) AS users
FROM (
    SELECT dt, uid, 'active' AS report, os, version FROM reported
    UNION ALL BY NAME SELECT dt, uid, 'new' AS report, channel FROM reported WHERE dt = first_dt
    UNION ALL BY NAME
    SELECT dt, uid, 'started' AS report FROM reported WHERE event_key = 'startVideo'
    UNION ALL BY NAME SELECT dt, uid, 'finished' AS report FROM reported WHERE {IS_FINISHED})
GROUP BY ALL
"""

LOAD_DAY_FILES = f"""
WITH repaired AS (
    SELECT file_name, [p[1], array_to_string(p[2:len(p) - 15], ',')] || p[len(p) - 14:] AS pieces
    FROM (SELECT file_name, string_split(line, ',') AS p FROM day_files) WHERE len(p) >= 17)
SELECT * FROM (SELECT {typed_fields("pieces")}, file_name AS dt FROM repaired)
WHERE level IS NOT NULL AND is_vip IS NOT NULL AND video_length IS NOT NULL
    AND start_video_time IS NOT NULL AND end_video_time IS NOT NULL AND event_time IS NOT NULL
"""

_QUOTED_FIELDS = ", ".join(
    rf"""CASE WHEN regexp_matches({name}::TEXT, '^$|[,"\r\n]')
        THEN '"' || replace({name}::TEXT, '"', '""') || '"' ELSE coalesce({name}::TEXT, '') END"""
    for name in FIELDS.split(",")
)

EXPORT_DAY_FILES = (
    f"SELECT dt, concat_ws(',', {_QUOTED_FIELDS}) AS line FROM user_behavior"
)

_FIELDS_NULLS_FIRST = ", ".join(f"{name} NULLS FIRST" for name in FIELDS.split(","))

CONSOLIDATE_EVENT_HISTORY = f"""
WITH records AS (
    SELECT {FIELDS}, 1 AS trust FROM user_behavior
    UNION ALL SELECT {FIELDS}, 2 FROM ({LOAD_DAY_FILES})
    UNION ALL SELECT {FIELDS}, 3 FROM {valid("behavior_log")}
    UNION ALL SELECT {FIELDS}, 4 FROM {valid(TOPIC_MESSAGES)}),
best AS (
    SELECT *, count(DISTINCT trust) OVER (PARTITION BY uid, event_key, event_time) AS sources
    FROM records
    WHERE uid IS NOT NULL AND event_key IS NOT NULL AND event_time BETWEEN 0 AND 9999999999
    QUALIFY row_number() OVER (
        PARTITION BY uid, event_key, event_time ORDER BY trust, {_FIELDS_NULLS_FIRST}) = 1)
SELECT * EXCLUDE (trust, sources) REPLACE ({MASKED_PHONE} AS phone), {day_of("event_time")} AS dt,
    ['user_behavior', 'day_files', 'behavior_log', 'behavior_messages'][trust] AS source,
    sources::INT AS source_count
FROM best
"""

"""DuckDB SQL fragments shared by the ``sql`` modules.

The reference SQL defines each query's expected result as directly as possible. It ignores
scalability and uses none of the library's code, so tests have an independent baseline.
"""

FIELDS = """uid, username, gender, level, is_vip, os, channel, net_config, ip, phone, video_id,
    video_length, start_video_time, end_video_time, version, event_key, event_time"""

IS_FINISHED = "(event_key = 'endVideo' AND end_video_time::HUGEINT - start_video_time >= video_length)"

# dt parsed as a date, or null if invalid.
DATE = """(CASE WHEN regexp_full_match(dt, '[0-9]{8}') AND dt >= '0001'
    THEN try_strptime(dt, '%Y%m%d')::DATE END)"""

MASKED_PHONE = r"regexp_replace(phone, '([0-9]{3})[0-9]{4}([0-9]{4})', '\1****\2', 'g')"

ARRIVAL_SECONDS = "floor(epoch_us(append_time) / 1000000)::BIGINT"

TOPIC_MESSAGES = f"""(SELECT *, {ARRIVAL_SECONDS} AS arrival FROM behavior_messages
    WHERE topic = 'user_behavior')"""

NOT_A_MEMBER = "uid NOT IN (SELECT uid FROM vip_users WHERE uid IS NOT NULL)"


def day_of(epoch_seconds: str) -> str:
    """Return SQL that formats epoch seconds as a yyyyMMdd date in UTC+8."""
    return f"strftime(make_timestamp(({epoch_seconds} + 28800) * 1000000), '%Y%m%d')"


def number(expr: str, sql_type: str) -> str:
    """Return SQL that casts an optionally signed digit string to a number, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def typed_fields(raw_fields: str) -> str:
    """Return a SQL projection of the typed event fields from a list of 17 strings."""
    sql_types = {
        4: "INT",
        5: "INT",
        12: "INT",
        13: "BIGINT",
        14: "BIGINT",
        17: "BIGINT",
    }
    columns = []
    for index, name in enumerate(FIELDS.split(","), start=1):
        expr = f"{raw_fields}[{index}]"
        columns.append(
            f"{number(expr, sql_types[index]) if index in sql_types else expr} AS {name}"
        )
    return ", ".join(columns)


def parse_lines_sql(relation: str) -> str:
    """Return SQL that parses TSV lines into event fields, ``field_count``, ``valid`` and ``dt``."""
    return f"""(
    SELECT *, coalesce(field_count = 17 AND dt IS NOT NULL AND level IS NOT NULL
        AND is_vip IS NOT NULL AND video_length IS NOT NULL AND start_video_time IS NOT NULL
        AND end_video_time IS NOT NULL, false) AS valid
    FROM (
        SELECT *,
            CASE WHEN event_time BETWEEN 0 AND 9999999999 THEN {day_of("event_time")} END AS dt
        FROM (
            SELECT * EXCLUDE (pieces), len(pieces)::INT AS field_count, {typed_fields("pieces")}
            FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS pieces FROM {relation}))))"""


def valid(relation: str) -> str:
    """Return SQL that parses a relation's lines and keeps only valid events."""
    return f"(SELECT * FROM {parse_lines_sql(relation)} WHERE valid)"


def geolocate_sql(relation: str) -> str:
    """Return SQL that enriches rows with ``ip_number``, ``range_lo`` and ``province`` by ``ip``."""
    return rf"""(
    WITH addressed AS (SELECT * FROM {relation}),
    octets AS (
        SELECT ip, string_split(ip, '.')::BIGINT[] AS o
        FROM (SELECT DISTINCT ip FROM addressed)
        WHERE regexp_full_match(ip, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')),
    numbers AS (
        SELECT ip, CASE WHEN list_max(o) <= 255
            THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS ip_number
        FROM octets),
    found AS (
        SELECT ip, ip_number, max(ip_lo) AS range_lo
        FROM numbers LEFT JOIN ip_ranges ON ip_number BETWEEN ip_lo AND ip_hi GROUP BY ALL)
    SELECT addressed.*, ip_number, range_lo, coalesce(region, '未知') AS province
    FROM addressed LEFT JOIN found USING (ip) LEFT JOIN ip_ranges ON ip_lo = range_lo)"""


def sessions(relation: str) -> str:
    """Return SQL that deduplicates a relation's events and assigns each a ``session_no``."""
    return f"""(
    SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY event_time) AS session_no
    FROM (
        SELECT *, coalesce(event_time::HUGEINT - lag(event_time) OVER (
            PARTITION BY uid ORDER BY event_time) > 1800, true)::INT AS opens
        FROM (SELECT DISTINCT uid, event_key, event_time FROM {relation}
              WHERE uid IS NOT NULL AND event_key IS NOT NULL AND event_time IS NOT NULL)))"""

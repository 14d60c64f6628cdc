"""DuckDB reference SQL for the exact account queries, run against the snapshot tables."""

from lessontrail.plans.sql_fragments import valid

_ACCOUNTS_AND_LINKS = f"""
seen AS (SELECT * FROM {valid("behavior_log")} WHERE uid != ''),
contacts AS (
    SELECT * FROM (
        SELECT uid, 'phone' AS kind, phone AS contact FROM seen WHERE phone != ''
        UNION
        SELECT uid, 'home', ip FROM seen WHERE ip != '' AND net_config = 'WIFI')
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10),
links AS (
    SELECT DISTINCT a.uid AS src, b.uid AS dst
    FROM contacts AS a JOIN contacts AS b USING (kind, contact))"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE {_ACCOUNTS_AND_LINKS},
reachable(uid, other) AS (
    SELECT uid, uid FROM seen UNION SELECT uid, dst FROM reachable JOIN links ON src = other)
SELECT uid, min(other) AS group_uid, count(*) AS group_size FROM reachable GROUP BY uid
"""

HOPS_FROM_FLAGGED_USERS = f"""
WITH RECURSIVE {_ACCOUNTS_AND_LINKS},
reached(uid, hops, nearest_uid) USING KEY (uid) AS (
    SELECT uid, 0, uid FROM unpayment_record WHERE uid IN (SELECT uid FROM seen)
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_uid) FROM reached JOIN links ON src = uid
    WHERE dst NOT IN (SELECT uid FROM recurring.reached) GROUP BY dst)
SELECT * FROM reached
"""

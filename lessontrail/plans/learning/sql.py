"""DuckDB reference SQL for the exact learning queries, run against the snapshot tables."""

from lessontrail.plans.sql_fragments import DATE, IS_FINISHED, day_of

STUDY_FEEDBACK = f"""
SELECT count(DISTINCT uid) FILTER (event_key = 'startVideo') AS watch_video_count,
    count(DISTINCT uid) FILTER ({IS_FINISHED}) AS complete_video_count
FROM user_behavior WHERE dt = '20190413'
"""

STUDY_FEEDBACK_BY_VIDEO = f"""
SELECT video_id, count(*) FILTER (started) AS started_users,
    count(*) FILTER (finished) AS finished_users,
    count(*) FILTER (started AND finished) AS both_users,
    both_users / nullif(started_users, 0) AS finish_rate
FROM (
    SELECT video_id, bool_or(event_key = 'startVideo') AS started, bool_or({IS_FINISHED}) AS finished
    FROM user_behavior
    WHERE uid IS NOT NULL AND video_id IS NOT NULL AND event_key IN ('startVideo', 'endVideo')
    GROUP BY video_id, uid)
GROUP BY video_id
"""

TOP_VIDEOS_BY_LEVEL = """
SELECT dt, level,
    (row_number() OVER (PARTITION BY dt, level ORDER BY viewers DESC, video_id))::INT AS place,
    video_id, viewers
FROM (
    SELECT dt, level, video_id, count(DISTINCT uid) AS viewers FROM user_behavior
    WHERE event_key = 'startVideo' AND uid IS NOT NULL AND video_id IS NOT NULL
        AND level IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 10
"""

STUDY_STREAKS = f"""
WITH days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY uid ORDER BY dt))::INT AS run
    FROM (SELECT DISTINCT uid, dt, {DATE} AS date FROM user_behavior
          WHERE uid IS NOT NULL AND {IS_FINISHED} AND {DATE} <= DATE '2019-04-14')),
streaks AS (
    SELECT uid, count(*) AS length, min(dt) AS first_dt, max(dt) AS last_dt
    FROM days GROUP BY uid, run)
SELECT uid, sum(length)::BIGINT AS study_days, max(length) AS longest_days,
    first(first_dt ORDER BY length DESC, first_dt) AS longest_from,
    coalesce(max(length) FILTER (last_dt = '20190414'), 0) AS current_days
FROM streaks GROUP BY uid
"""

VIDEO_VIEWINGS = f"""
SELECT uid, video_id, start_video_time, min(dt) AS dt,
    bool_or(event_key = 'startVideo') AS has_start, bool_or(event_key = 'endVideo') AS has_end,
    max(try(end_video_time - start_video_time)) FILTER (event_key = 'endVideo') AS watched_seconds,
    coalesce(bool_or({IS_FINISHED}), false) AS finished
FROM user_behavior
WHERE event_key IN ('startVideo', 'endVideo')
    AND uid IS NOT NULL AND video_id IS NOT NULL AND start_video_time IS NOT NULL
GROUP BY uid, video_id, start_video_time
"""

VIDEO_DROP_OFF_CURVE = """
SELECT video_id, tenth::INT AS tenth, count(*) AS viewings,
    count(*) FILTER (10 * (end_video_time::HUGEINT - start_video_time) >= tenth * video_length)
        AS reached,
    reached / viewings AS reached_share
FROM (
    SELECT DISTINCT uid, video_id, start_video_time, end_video_time, video_length,
        unnest(range(1, 11)) AS tenth
    FROM user_behavior
    WHERE event_key = 'endVideo' AND uid IS NOT NULL AND video_id IS NOT NULL AND video_length > 0
        AND 0 < start_video_time AND start_video_time <= end_video_time)
GROUP BY video_id, tenth
"""

_PLAYED_SECONDS = """(
SELECT uid, unnest(range(start_video_time, end_video_time)) AS moment
FROM (
    SELECT DISTINCT uid, video_id, start_video_time, end_video_time FROM user_behavior
    WHERE event_key = 'endVideo' AND uid IS NOT NULL AND start_video_time BETWEEN 1 AND 9999999999
        AND end_video_time::HUGEINT - start_video_time BETWEEN 1 AND 86400))"""

DAILY_STUDY_TIME = f"""
SELECT uid, {day_of("min(moment)")} AS study_dt, count(DISTINCT moment) AS study_seconds
FROM {_PLAYED_SECONDS} GROUP BY uid, (moment + 28800) // 86400
"""

PEAK_CONCURRENT_VIEWINGS = f"""
SELECT moment - moment % 3600 AS hour_start, max(playing) AS peak_viewings,
    first(moment ORDER BY playing DESC, moment) AS peak_time, sum(playing)::BIGINT AS played_seconds
FROM (SELECT moment, count(*) AS playing FROM {_PLAYED_SECONDS} GROUP BY moment)
GROUP BY hour_start
"""

_VIDEO_STARTS = """(
SELECT DISTINCT uid, dt, event_time, video_id FROM user_behavior
WHERE event_key = 'startVideo' AND uid IS NOT NULL AND event_time IS NOT NULL
    AND video_id IS NOT NULL)"""

_PAGERANK_ITERATIONS = ", ".join(
    f"""step_{iteration + 1} AS MATERIALIZED (
    SELECT video_id, 0.15 / total + 0.85 * (coalesce(received, 0) + coalesce((
        SELECT sum(score) FROM step_{iteration} WHERE video_id NOT IN (SELECT src FROM edges)
    ), 0) / total) AS score
    FROM videos LEFT JOIN (
        SELECT dst, sum(score * share) AS received
        FROM edges JOIN step_{iteration} ON src = video_id GROUP BY dst) ON dst = video_id)"""
    for iteration in range(20)
)

VIDEO_PATH_RANK = f"""
WITH videos AS (SELECT video_id, count(*) OVER () AS total FROM {_VIDEO_STARTS} GROUP BY video_id),
edges AS (
    SELECT src, dst, count(DISTINCT uid) / sum(count(DISTINCT uid)) OVER (PARTITION BY src) AS share
    FROM (
        SELECT uid, video_id AS src,
            lead(video_id) OVER (PARTITION BY uid, dt ORDER BY event_time, video_id) AS dst
        FROM {_VIDEO_STARTS})
    WHERE src != dst GROUP BY src, dst),
step_0 AS (SELECT video_id, 1 / total AS score FROM videos), {_PAGERANK_ITERATIONS}
SELECT * FROM step_20
"""

_REACH_ITERATIONS = ", ".join(f"""step_{iteration + 1} AS MATERIALIZED (
    SELECT starts.video_id, count(*) AS start_count,
        avg(CASE WHEN then_order THEN 1 ELSE coalesce(earlier.order_chance, 0) END) AS order_chance
    FROM starts LEFT JOIN step_{iteration} AS earlier ON earlier.video_id = then_video
    GROUP BY starts.video_id)""" for iteration in range(20))

VIDEO_ORDER_REACH = f"""
WITH starts AS (
    SELECT video_id, lead(video_id) OVER w AS then_video,
        lead(video_id IS NULL) OVER w AS then_order
    FROM (
        SELECT * FROM {_VIDEO_STARTS}
        UNION
        SELECT uid, dt, event_time, NULL FROM user_behavior
        WHERE event_key = 'completeOrder' AND uid IS NOT NULL AND event_time IS NOT NULL)
    WINDOW w AS (PARTITION BY uid, dt ORDER BY event_time, video_id NULLS LAST)
    QUALIFY video_id IS NOT NULL),
step_0 AS (SELECT DISTINCT video_id, 0::DOUBLE AS order_chance FROM starts), {_REACH_ITERATIONS}
SELECT * FROM step_20
"""

RELATED_VIDEOS = """
WITH audiences AS (
    SELECT video_id, uid, count(*) OVER (PARTITION BY video_id) AS size FROM user_behavior
    WHERE event_key = 'startVideo' AND uid IS NOT NULL AND video_id IS NOT NULL
    GROUP BY video_id, uid),
pairs AS (
    SELECT a.video_id, b.video_id AS related_id, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.uid = b.uid AND a.video_id != b.video_id
    GROUP BY a.video_id, b.video_id, a.size, b.size HAVING count(*) >= 2)
SELECT video_id,
    (row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, related_id))::INT AS place,
    related_id, shared_users, similarity
FROM pairs QUALIFY place <= 5
"""

QUIZ_COMPLETION_BY_VIDEO = """
WITH timed AS (
    SELECT uid, event_key, video_id, event_time::HUGEINT AS second FROM user_behavior
    WHERE uid IS NOT NULL AND event_time IS NOT NULL),
viewed AS (FROM timed WHERE event_key IN ('startVideo', 'endVideo') AND video_id IS NOT NULL),
begun AS (SELECT DISTINCT uid, second FROM timed WHERE event_key = 'startQuiz'),
quizzes AS (
    SELECT begun.*, video_id
    FROM begun JOIN viewed
        ON begun.uid = viewed.uid AND begun.second - viewed.second BETWEEN 0 AND 1800
    QUALIFY row_number() OVER (PARTITION BY begun.uid, begun.second
        ORDER BY viewed.second DESC, event_key != 'endVideo', video_id) = 1),
submitted AS (
    SELECT timed.uid, max(begun.second) AS second
    FROM timed JOIN begun
        ON timed.uid = begun.uid AND timed.second - begun.second BETWEEN 0 AND 1800
    WHERE event_key = 'submitQuiz' GROUP BY timed.uid, timed.second)
SELECT *, quiz_submitters / nullif(quiz_starters, 0) AS completion_rate
FROM (
    SELECT video_id, course_id, lesson_no,
        (SELECT count(DISTINCT uid) FROM viewed WHERE video_id = listed.video_id) AS viewers,
        (SELECT count(DISTINCT uid) FROM quizzes WHERE video_id = listed.video_id) AS quiz_starters,
        (SELECT count(DISTINCT uid) FROM quizzes SEMI JOIN submitted USING (uid, second)
         WHERE video_id = listed.video_id) AS quiz_submitters
    FROM video_catalog AS listed)
"""

COURSE_PROGRESS = f"""
WITH seen AS (
    SELECT uid, video_id, bool_or({IS_FINISHED}) AS finished, max(event_time) AS last_time
    FROM user_behavior WHERE uid IS NOT NULL AND event_key IN ('startVideo', 'endVideo')
    GROUP BY ALL)
SELECT uid, course_id, count(*) AS course_videos, count(seen.video_id) AS seen_videos,
    count(*) FILTER (finished) AS finished_videos, finished_videos / course_videos AS progress,
    first(video_id ORDER BY lesson_no, video_id) FILTER (finished IS NOT TRUE) AS next_video_id,
    max(last_time) AS last_time
FROM (SELECT DISTINCT uid, course_id FROM seen JOIN video_catalog USING (video_id))
    JOIN video_catalog USING (course_id) LEFT JOIN seen USING (uid, video_id)
GROUP BY uid, course_id
"""

COURSE_SURVIVAL = f"""
WITH placed AS (
    SELECT *, min(lesson_no) OVER same AS first_no, max(lesson_no) OVER same AS last_no
    FROM video_catalog WINDOW same AS (PARTITION BY course_id)),
learners AS (
    SELECT course_id, max(lesson_no) AS furthest,
        furthest < last_no AND max(dt) < '20190401' AS is_gone
    FROM user_behavior JOIN placed USING (video_id)
    WHERE event_key = 'startVideo' AND uid IS NOT NULL AND {DATE} <= DATE '2019-04-14'
    GROUP BY uid, course_id, first_no, last_no HAVING min(lesson_no) = first_no)
SELECT *, product(if(reached = 0, 1, 1 - dropped / reached))
    OVER (PARTITION BY course_id ORDER BY lesson_no) AS survival
FROM (
    SELECT course_id, lesson_no, count(*) FILTER (furthest >= lesson_no) AS reached,
        count(*) FILTER (furthest = lesson_no AND is_gone) AS dropped
    FROM (SELECT DISTINCT course_id, lesson_no FROM placed) LEFT JOIN learners USING (course_id)
    GROUP BY ALL)
"""

VIDEO_LENGTH_AUDIT = """
WITH ends AS (
    SELECT video_id, video_length, end_video_time::HUGEINT - start_video_time AS watched,
        count(video_length) OVER (PARTITION BY video_id, video_length) AS votes
    FROM user_behavior WHERE event_key = 'endVideo' AND video_id IS NOT NULL),
judged AS (
    SELECT *, (watched >= video_length) IS TRUE AS by_app,
        (watched >= true_length) IS TRUE AS truly
    FROM ends FULL JOIN video_catalog USING (video_id))
SELECT video_id, course_id IS NOT NULL AS listed, true_length, count(votes) AS end_rows,
    first(video_length ORDER BY votes DESC, video_length) AS usual_length,
    if(true_length IS NULL, NULL, count(votes) FILTER (video_length IS DISTINCT FROM true_length))
        AS wrong_length_rows,
    if(true_length IS NULL, NULL, count(*) FILTER (by_app AND NOT truly)) AS false_finishes,
    if(true_length IS NULL, NULL, count(*) FILTER (truly AND NOT by_app)) AS missed_finishes
FROM judged GROUP BY video_id, course_id, true_length
"""

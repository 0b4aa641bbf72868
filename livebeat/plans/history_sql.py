"""DuckDB SQL stating what the queries on sessions and stored totals return."""

from __future__ import annotations

from livebeat.plans.event_sql import ENTRY_10S_CTE, ENTRY_HOURLY_CTE, MEASURE_SUMS, PEAKS_CTE, indicators_sql, with_events

FILE_HOUR = ("CASE WHEN regexp_full_match(substr(split_part(file_id, '-', -1), 1, 10), '[0-9]{10}') "
             "THEN try_strptime(substr(split_part(file_id, '-', -1), 1, 10), '%Y%m%d%H') END")

_RUNS_CTE = """runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip, entry_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT *, CASE WHEN epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY ip, entry_id ORDER BY event_time)) > 60
                       THEN 1 ELSE 0 END AS brk
        FROM events WHERE ip_number IS NOT NULL)),
spans AS (
  SELECT ip, entry_id, session, min(event_time) AS first, max(event_time) AS last FROM runs GROUP BY ALL)"""

SESSION_LENGTH_BY_ENTRY_SQL = with_events(
    """SELECT entry_id, length_seconds, sessions,
       sum(sessions) OVER (PARTITION BY entry_id ORDER BY length_seconds DESC) / sum(sessions) OVER (PARTITION BY entry_id)
         AS share_at_least
    FROM (SELECT entry_id, CAST(epoch(last) - epoch(first) AS BIGINT) AS length_seconds, count(*) AS sessions
          FROM spans GROUP BY 1, 2)""", _RUNS_CTE)

EXITS_AFTER_BUFFERING_SQL = with_events(
    """SELECT entry_id, count(*) FILTER (buffered) AS buffered_moments, count(*) FILTER (buffered AND leaves) AS buffered_exits,
       count(*) FILTER (buffered AND leaves) / nullif(count(*) FILTER (buffered), 0) AS buffered_exit_rate,
       count(*) FILTER (NOT buffered) AS smooth_moments, count(*) FILTER (NOT buffered AND leaves) AS smooth_exits,
       count(*) FILTER (NOT buffered AND leaves) / nullif(count(*) FILTER (NOT buffered), 0) AS smooth_exit_rate
    FROM (SELECT r.entry_id, r.event_time = s.last AS leaves, bool_or(r.buffer_time > 0) AS buffered
          FROM runs r JOIN spans s USING (ip, entry_id, session)
          GROUP BY r.ip, r.entry_id, r.session, r.event_time, s.last
          HAVING r.event_time < s.last OR epoch((SELECT max(event_time) FROM events)) - epoch(s.last) >= 60)
    GROUP BY entry_id""", _RUNS_CTE)

REPORT_ENTRY_TOTAL_STORED_SQL = f"""
SELECT entry_id, {indicators_sql()}
FROM (SELECT entry_id, {MEASURE_SUMS} FROM rollup_history
      WHERE event_time >= (SELECT max(event_time) - INTERVAL 23 HOUR FROM rollup_history) GROUP BY entry_id)"""

AUDIT_STORED_ROLLUP_SQL = with_events(
    """SELECT coalesce(h.entry_id, l.entry_id) AS entry_id, coalesce(h.event_time, l.event_time) AS event_time,
       CASE WHEN h.entry_id IS NULL THEN 'missing' WHEN l.entry_id IS NULL THEN 'unlogged'
            WHEN h.plays = l.plays AND h.alive = l.alive AND coalesce(h.dvr_alive, 0) = l.dvr_alive AND h.bitrate = l.bitrate
                 AND h.bitrate_count = l.bitrate_count AND abs(h.buffer_time - l.buffer_time) < 0.0005 THEN 'equal'
            ELSE 'different' END AS status,
       coalesce(h.plays, 0) - coalesce(l.plays, 0) AS plays_diff, coalesce(h.alive, 0) - coalesce(l.alive, 0) AS alive_diff,
       coalesce(h.dvr_alive, 0) - coalesce(l.dvr_alive, 0) AS dvr_alive_diff,
       coalesce(h.bitrate, 0) - coalesce(l.bitrate, 0) AS bitrate_diff,
       coalesce(h.bitrate_count, 0) - coalesce(l.bitrate_count, 0) AS bitrate_count_diff,
       h.buffer_time AS stored_buffer_time, l.buffer_time AS logged_buffer_time
    FROM (SELECT * FROM rollup_history, covered WHERE event_time >= first AND event_time < last) h
    FULL JOIN (SELECT * FROM entry_hourly, covered WHERE event_time >= first AND event_time < last) l
      ON h.entry_id = l.entry_id AND h.event_time = l.event_time""",
    f"{ENTRY_HOURLY_CTE},\ncovered AS (SELECT min({FILE_HOUR}) AS first, max({FILE_HOUR}) AS last FROM log_lines)")

WITHDRAW_LOG_FILES_SQL = with_events(
    "SELECT h.*, p.audience, p.dvr_audience FROM entry_hourly h JOIN peaks p USING (entry_id, event_time)",
    ",\n".join([f"""kept AS (SELECT * FROM events
  WHERE {FILE_HOUR} IS DISTINCT FROM (SELECT max({FILE_HOUR}) - INTERVAL 1 HOUR FROM log_lines))""",
                ENTRY_10S_CTE.replace("FROM events", "FROM kept"), ENTRY_HOURLY_CTE.replace("FROM events", "FROM kept"), PEAKS_CTE]))

"""DuckDB SQL stating what each query returns, keyed by query name."""

from __future__ import annotations

from livebeat.plans.event_sql import (
    ENTRY_10S_CTE, ENTRY_HOURLY_CTE, MEASURE_SUMS, PEAKS_CTE, indicators_sql, ipv4_number, ratio, with_events,
)
from livebeat.plans.history_sql import (
    AUDIT_STORED_ROLLUP_SQL, EXITS_AFTER_BUFFERING_SQL, REPORT_ENTRY_TOTAL_STORED_SQL, SESSION_LENGTH_BY_ENTRY_SQL,
    WITHDRAW_LOG_FILES_SQL,
)
from livebeat.plans.reports import ALL_FROM, ALL_TO

EVENT_COLS = ("file_id, line_no, event_time, partner_id, entry_id, country, city, referrer, plays, alive, "
              "dvr_alive, bitrate, bitrate_count, buffer_time, ip, parse_status")

LOGS_TO_EVENTS_SQL = with_events(f"SELECT {EVENT_COLS} FROM events")
QUARANTINE_SQL = with_events("SELECT file_id, line_no, value, reason FROM rejects")
SPLIT_LOG_LINES_SQL = with_events(
    "SELECT file_id, line_no, ip, log_time, request, CAST(status_text AS INTEGER) AS status "
    "FROM parsed WHERE matched")
BEACON_FIELDS_SQL = with_events(
    "SELECT file_id, line_no, entry_id, partner_id, buffer_time, CAST(bitrate AS BIGINT) AS bitrate, "
    "CAST(bitrate_count AS BIGINT) AS bitrate_count, referrer, event_index, event_type, plays, alive, "
    "dvr_alive, parse_status FROM parsed WHERE matched AND is_beacon")
ALIGN_HEARTBEATS_SQL = with_events("SELECT file_id, line_no, offset_seconds, event_time FROM timed")
GEOLOCATE_SQL = with_events(
    """SELECT a.ip, a.ip_number, coalesce(r.country_name, 'N/A') AS country, coalesce(r.city, 'N/A') AS city
    FROM addrs a LEFT JOIN ranges r ON a.ip_number >= r.ip_from AND a.ip_number < r.ip_to""",
    f"addrs AS (SELECT DISTINCT ip, {ipv4_number('ip')} AS ip_number FROM parsed WHERE matched AND is_beacon)")
PARSE_QUALITY_SQL = with_events(
    """SELECT file_id, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS events,
       count(*) FILTER (WHERE reason IS NULL AND parse_status = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE reason = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE reason = 'not_beacon') AS not_beacon,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time
    FROM parsed GROUP BY file_id""")
FIND_REPEATED_SQL = """
SELECT file_id, value, count(DISTINCT line_no) AS copies, min(line_no) AS first_line
FROM log_lines GROUP BY file_id, value HAVING count(DISTINCT line_no) >= 2"""
_HOUR_ID = ("CASE WHEN regexp_full_match(substr(split_part(file_id, '-', -1), 1, 10), '[0-9]{10}') "
            "THEN try_strptime(substr(split_part(file_id, '-', -1), 1, 10), '%Y%m%d%H') END")
_FILE_TIME = ("CASE WHEN regexp_full_match(split_part(file_id, '-', -1), '[0-9]{14}') "
              "THEN try_strptime(split_part(file_id, '-', -1), '%Y%m%d%H%M%S') END")
LATE_LINES_SQL = with_events(
    f"""SELECT file_id, hour_id,
       count(*) FILTER (WHERE matched AND log_time IS NOT NULL) AS lines,
       count(*) FILTER (WHERE matched AND log_time IS NOT NULL AND log_time < hour_id) AS late_lines,
       max(CASE WHEN matched AND log_time IS NOT NULL
                THEN CAST(epoch(file_time) - epoch(log_time) AS BIGINT) END) AS max_lag_seconds
    FROM (SELECT *, {_HOUR_ID} AS hour_id, {_FILE_TIME} AS file_time FROM parsed) p
    WHERE hour_id IS NOT NULL GROUP BY file_id, hour_id""")
HOST_TRAFFIC_SQL = with_events(
    """SELECT regexp_extract(file_id, '^(.*)-', 1) AS host, date_trunc('minute', log_time) AS minute,
       count(*) AS requests, count(*) FILTER (WHERE is_beacon) AS beacons, count(DISTINCT ip) AS addresses
    FROM parsed WHERE matched AND log_time IS NOT NULL GROUP BY 1, 2""")

ROLLUP_ENTRY_10S_SQL = with_events("SELECT * FROM entry_10s", ENTRY_10S_CTE)
ROLLUP_ENTRY_HOURLY_SQL = with_events("SELECT * FROM entry_hourly", ENTRY_HOURLY_CTE)
ROLLUP_LOCATION_10S_SQL = with_events(
    f"SELECT entry_id, event_time, country, city, {MEASURE_SUMS} FROM events GROUP BY entry_id, event_time, country, city")
ROLLUP_REFERRER_HOURLY_SQL = with_events(
    f"""SELECT entry_id, date_trunc('hour', event_time) AS event_time, referrer, {MEASURE_SUMS}
    FROM events GROUP BY entry_id, date_trunc('hour', event_time), referrer""")
ROLLUP_PARTNER_HOURLY_SQL = with_events(
    f"""SELECT partner_id, date_trunc('hour', event_time) AS event_time, {MEASURE_SUMS}
    FROM events GROUP BY partner_id, date_trunc('hour', event_time)""")
ROLLUP_PARTNER_10S_SQL = with_events(
    f"SELECT partner_id, event_time, {MEASURE_SUMS} FROM events GROUP BY partner_id, event_time")
ROLLUP_ENTRY_HOURLY_PEAK_SQL = with_events("SELECT * FROM peaks", f"{ENTRY_10S_CTE},\n{PEAKS_CTE}")
ROLLUP_PARTNER_ENTRIES_SQL = with_events(
    """SELECT partner_id, entry_id, max(date_trunc('hour', event_time)) AS event_time
    FROM events GROUP BY partner_id, entry_id""")
PARTNER_COUNTRY_HOURLY_SQL = with_events(
    f"""SELECT partner_id, date_trunc('hour', event_time) AS event_time, country, {MEASURE_SUMS}
    FROM events GROUP BY partner_id, date_trunc('hour', event_time), country""")
ENTRY_PARTNER_CONFLICTS_SQL = with_events(
    """SELECT entry_id, list_sort(list(DISTINCT partner_id)) AS partner_ids, count(*) AS events
    FROM events WHERE parse_status = 'ok' GROUP BY entry_id HAVING count(DISTINCT partner_id) >= 2""")

_SUMS_ROW = ("CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(alive) AS BIGINT) AS alive, "
             "CAST(sum(dvr_alive) AS BIGINT) AS dvr_alive, CAST(sum(bitrate) AS BIGINT) AS bitrate, "
             "CAST(sum(bitrate_count) AS BIGINT) AS bitrate_count, CAST(sum(buffer_time) AS DOUBLE) AS buffer_time")
_NULL_SUMS = ("NULL::BIGINT AS plays, NULL::BIGINT AS alive, NULL::BIGINT AS dvr_alive, NULL::BIGINT AS bitrate, "
              "NULL::BIGINT AS bitrate_count, NULL::DOUBLE AS buffer_time")
RUN_AGGREGATION_CYCLE_SQL = with_events(
    f"""SELECT 'rollup_entry_10s' AS table_name, count(*) AS rows, {_SUMS_ROW} FROM entry_10s
    UNION ALL SELECT 'rollup_entry_hourly', count(*), {_SUMS_ROW} FROM entry_hourly
    UNION ALL SELECT 'rollup_location_10s', count(*), {_SUMS_ROW} FROM (SELECT entry_id, event_time, country, city, {MEASURE_SUMS} FROM events GROUP BY 1, 2, 3, 4)
    UNION ALL SELECT 'rollup_referrer_hourly', count(*), {_SUMS_ROW} FROM (SELECT entry_id, date_trunc('hour', event_time), referrer, {MEASURE_SUMS} FROM events GROUP BY 1, 2, 3)
    UNION ALL SELECT 'rollup_partner_hourly', count(*), {_SUMS_ROW} FROM (SELECT partner_id, date_trunc('hour', event_time), {MEASURE_SUMS} FROM events GROUP BY 1, 2)
    UNION ALL SELECT 'rollup_entry_hourly_peak', count(*), {_NULL_SUMS} FROM peaks
    UNION ALL SELECT 'rollup_partner_entries', count(*), {_NULL_SUMS} FROM (SELECT DISTINCT partner_id, entry_id FROM events)""",
    f"{ENTRY_10S_CTE},\n{ENTRY_HOURLY_CTE},\n{PEAKS_CTE}")

ENTRY_DAILY_SUMMARY_SQL = with_events(
    f"""SELECT entry_id, day, {indicators_sql()}, peak_audience, peak_dvr_audience FROM (
      SELECT entry_id, CAST(event_time AS DATE) AS day,
             sum(plays) AS plays, sum(alive) AS alive, sum(dvr_alive) AS dvr_alive, sum(bitrate) AS bitrate,
             sum(bitrate_count) AS bitrate_count, CAST(sum(CAST(buffer_time AS DECIMAL(38,9))) AS DOUBLE) AS buffer_time,
             CAST(max(alive) AS BIGINT) AS peak_audience, CAST(max(dvr_alive) AS BIGINT) AS peak_dvr_audience
      FROM entry_10s GROUP BY 1, 2)""", ENTRY_10S_CTE)
TOP_ENTRIES_BY_HOUR_SQL = with_events(
    """SELECT event_time, rank, entry_id, alive, plays FROM (
      SELECT *, CAST(row_number() OVER (PARTITION BY event_time ORDER BY alive DESC, entry_id) AS INTEGER) AS rank
      FROM entry_hourly) WHERE rank <= 10""", ENTRY_HOURLY_CTE)
TOP_REFERRERS_BY_PARTNER_SQL = with_events(
    """SELECT partner_id, rank, referrer, plays FROM (
      SELECT *, CAST(row_number() OVER (PARTITION BY partner_id ORDER BY plays DESC, referrer) AS INTEGER) AS rank
      FROM (SELECT partner_id, referrer, CAST(sum(plays) AS BIGINT) AS plays FROM events GROUP BY 1, 2))
    WHERE rank <= 5""")
COUNTRY_AUDIENCE_SHARE_SQL = with_events(
    """SELECT entry_id, country, alive,
       CASE WHEN sum(alive) OVER (PARTITION BY entry_id) > 0
            THEN alive / sum(alive) OVER (PARTITION BY entry_id) END AS share
    FROM (SELECT entry_id, country, CAST(sum(alive) AS BIGINT) AS alive FROM events GROUP BY 1, 2)""")
BUFFERING_BY_LOCATION_SQL = with_events(
    f"""SELECT country, city, CAST(plays + alive + dvr_alive AS BIGINT) AS beacons, buffer_time AS buffer_seconds,
       {ratio('buffer_time', 'plays + alive + dvr_alive', 6)} AS buffer_per_minute
    FROM (SELECT country, city, {MEASURE_SUMS} FROM events GROUP BY 1, 2)""")
DVR_SHARE_BY_ENTRY_SQL = with_events(
    """SELECT entry_id, live, dvr, CASE WHEN live + dvr > 0 THEN dvr / (live + dvr) END AS dvr_share
    FROM (SELECT entry_id, CAST(sum(alive) AS BIGINT) AS live, CAST(sum(dvr_alive) AS BIGINT) AS dvr
          FROM events GROUP BY 1)""")
PARTNER_VIEWING_DAILY_SQL = with_events(
    """SELECT partner_id, CAST(event_time AS DATE) AS day,
       CAST(10 * (sum(alive) + sum(dvr_alive)) AS BIGINT) AS seconds_viewed,
       CAST(sum(plays) AS BIGINT) AS plays, count(DISTINCT entry_id) AS entries
    FROM events GROUP BY 1, 2""")
PARTNER_HOURLY_PEAK_SQL = with_events(
    """SELECT partner_id, date_trunc('hour', event_time) AS event_time,
       CAST(max(alive) AS BIGINT) AS audience, CAST(max(dvr_alive) AS BIGINT) AS dvr_audience
    FROM (SELECT partner_id, event_time, sum(alive) AS alive, sum(dvr_alive) AS dvr_alive FROM events GROUP BY 1, 2)
    GROUP BY 1, 2""")
EXACT_UNIQUE_VIEWERS_SQL = with_events(
    """SELECT entry_id, date_trunc('hour', event_time) AS event_time,
       count(DISTINCT CASE WHEN plays + alive + dvr_alive > 0 THEN ip END) AS viewers
    FROM events GROUP BY 1, 2""")
VIEWER_SESSIONS_SQL = with_events(
    """SELECT ip, entry_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS beats, CAST(sum(plays) AS BIGINT) AS plays,
       CAST(10 * (sum(alive) + sum(dvr_alive)) AS BIGINT) AS seconds_viewed
    FROM (SELECT *, sum(brk) OVER (PARTITION BY ip, entry_id ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
          FROM (SELECT *, CASE WHEN epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY ip, entry_id ORDER BY event_time)) > 60
                               THEN 1 ELSE 0 END AS brk
                FROM events WHERE ip_number IS NOT NULL))
    GROUP BY ip, entry_id, session""")

_RANGE = f"epoch(event_time) BETWEEN {ALL_FROM - ALL_FROM % 10} AND {ALL_TO - ALL_TO % 10}"
_HOURS = f"epoch(event_time) > {ALL_FROM} AND epoch(event_time) <= {ALL_TO}"
_RANGE_PEAKS = f"""rpeaks AS (
  SELECT entry_id, CAST(max(audience) AS BIGINT) AS peak_audience, CAST(max(dvr_audience) AS BIGINT) AS peak_dvr_audience
  FROM peaks WHERE {_RANGE} GROUP BY entry_id)"""
_SUMMED = ("sum(plays) AS plays, sum(alive) AS alive, sum(dvr_alive) AS dvr_alive, sum(bitrate) AS bitrate, "
           "sum(bitrate_count) AS bitrate_count, CAST(sum(CAST(buffer_time AS DECIMAL(38,9))) AS DOUBLE) AS buffer_time")


def _entry_total(table: str) -> str:
    return (f"""SELECT t.entry_id, {indicators_sql('t.')},
       coalesce(p.peak_audience, 0) AS peak_audience, coalesce(p.peak_dvr_audience, 0) AS peak_dvr_audience
    FROM (SELECT entry_id, {_SUMMED} FROM {table} WHERE {_RANGE} GROUP BY entry_id) t
    LEFT JOIN rpeaks p USING (entry_id)""")


REPORT_ENTRY_TOTAL_LIVE_SQL = with_events(_entry_total("entry_10s"), f"{ENTRY_10S_CTE},\n{PEAKS_CTE},\n{_RANGE_PEAKS}")
REPORT_ENTRY_TOTAL_PAST_SQL = with_events(
    _entry_total("entry_hourly"), f"{ENTRY_10S_CTE},\n{ENTRY_HOURLY_CTE},\n{PEAKS_CTE},\n{_RANGE_PEAKS}")
REPORT_PARTNER_TOTAL_LIVE_SQL = with_events(
    f"""SELECT {indicators_sql()} FROM (
      SELECT coalesce(sum(plays), 0) AS plays, coalesce(sum(alive), 0) AS alive, coalesce(sum(dvr_alive), 0) AS dvr_alive,
             coalesce(sum(bitrate), 0) AS bitrate, coalesce(sum(bitrate_count), 0) AS bitrate_count,
             coalesce(CAST(sum(CAST(buffer_time AS DECIMAL(38,9))) AS DOUBLE), 0.0) AS buffer_time
      FROM entry_10s WHERE {_RANGE})""", ENTRY_10S_CTE)
REPORT_PARTNER_TOTAL_PAST_SQL = with_events(
    f"""SELECT partner_id, {indicators_sql()} FROM (
      SELECT partner_id, {_SUMMED} FROM (
        SELECT partner_id, date_trunc('hour', event_time) AS event_time, {MEASURE_SUMS} FROM events GROUP BY 1, 2)
      WHERE {_HOURS} GROUP BY partner_id)""")
REPORT_ENTRY_TIMELINE_SQL = with_events(
    f"""SELECT entry_id, CAST(epoch(event_time) AS BIGINT) AS timestamp, alive AS audience, dvr_alive AS dvr_audience
    FROM entry_10s WHERE {_RANGE} ORDER BY timestamp, entry_id""", ENTRY_10S_CTE)
REPORT_ENTRY_TIMELINE_STRING_SQL = with_events(
    f"""SELECT coalesce(string_agg(CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR) || ',' || alive || ',' || dvr_alive || ';', ''
                                  ORDER BY event_time, entry_id), '') AS timeline,
       count(*) AS points
    FROM entry_10s WHERE {_RANGE}""", ENTRY_10S_CTE)
REPORT_ENTRY_GEO_TIMELINE_SQL = with_events(
    f"""SELECT l.entry_id, CAST(epoch(l.event_time) AS BIGINT) AS timestamp, l.country, l.city,
       coalesce(c.latitude, 0.0) AS country_lat, coalesce(c.longitude, 0.0) AS country_lon,
       coalesce(y.latitude, 0.0) AS city_lat, coalesce(y.longitude, 0.0) AS city_lon,
       {indicators_sql('l.')}, count(*) OVER () AS total_count
    FROM (SELECT entry_id, event_time, upper(country) AS country, upper(city) AS city, {MEASURE_SUMS}
          FROM events GROUP BY entry_id, event_time, events.country, events.city) l
    LEFT JOIN (SELECT country, unnest(min(struct_pack(latitude, longitude))) FROM country_coords GROUP BY country) c
      ON c.country = l.country
    LEFT JOIN (SELECT country_name AS country, city, round(arg_min(latitude, ip_from), 4) AS latitude,
                      round(arg_min(longitude, ip_from), 4) AS longitude
               FROM ip_blocks WHERE country_name IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) y
      ON y.country = l.country AND y.city = l.city
    WHERE {_RANGE.replace('event_time', 'l.event_time')}
    ORDER BY audience DESC, timestamp DESC, l.entry_id, l.country, l.city""")
REPORT_REFERRER_TOTAL_SQL = with_events(
    f"""SELECT referrer, plays, count(*) OVER () AS total_count FROM (
      SELECT referrer, CAST(sum(plays) AS BIGINT) AS plays FROM (
        SELECT entry_id, date_trunc('hour', event_time) AS event_time, referrer, sum(plays) AS plays
        FROM events GROUP BY 1, 2, 3) WHERE {_HOURS} GROUP BY referrer)
    ORDER BY plays DESC, referrer""")
REPORT_LIVE_ENTRIES_SQL = with_events(
    """SELECT entry_id FROM reg, busiest, nowt
    WHERE reg.partner_id = busiest.p AND epoch(reg.event_time) > nowt.now - 37 * 3600 ORDER BY entry_id""",
    """reg AS (SELECT partner_id, entry_id, max(date_trunc('hour', event_time)) AS event_time FROM events GROUP BY 1, 2),
busiest AS (SELECT partner_id AS p FROM events GROUP BY 1 ORDER BY count(*) DESC, partner_id LIMIT 1),
nowt AS (SELECT max(epoch(event_time)) + 3600 AS now FROM reg)""")
RANGE_PEAKS_SQL = with_events("SELECT * FROM rpeaks", f"{ENTRY_10S_CTE},\n{PEAKS_CTE},\n{_RANGE_PEAKS}")

ORACLE_SQL = {
    "logs_to_events": LOGS_TO_EVENTS_SQL,
    "quarantine_bad_lines": QUARANTINE_SQL,
    "split_log_lines": SPLIT_LOG_LINES_SQL,
    "beacon_fields": BEACON_FIELDS_SQL,
    "align_heartbeats": ALIGN_HEARTBEATS_SQL,
    "geolocate_addresses": GEOLOCATE_SQL,
    "parse_quality_by_file": PARSE_QUALITY_SQL,
    "find_repeated_lines": FIND_REPEATED_SQL,
    "late_lines_by_file": LATE_LINES_SQL,
    "host_traffic_by_minute": HOST_TRAFFIC_SQL,
    "rollup_entry_10s": ROLLUP_ENTRY_10S_SQL,
    "rollup_entry_hourly": ROLLUP_ENTRY_HOURLY_SQL,
    "rollup_location_10s": ROLLUP_LOCATION_10S_SQL,
    "rollup_referrer_hourly": ROLLUP_REFERRER_HOURLY_SQL,
    "rollup_partner_hourly": ROLLUP_PARTNER_HOURLY_SQL,
    "rollup_partner_10s": ROLLUP_PARTNER_10S_SQL,
    "rollup_entry_hourly_peak": ROLLUP_ENTRY_HOURLY_PEAK_SQL,
    "rollup_partner_entries": ROLLUP_PARTNER_ENTRIES_SQL,
    "partner_country_hourly": PARTNER_COUNTRY_HOURLY_SQL,
    "entry_partner_conflicts": ENTRY_PARTNER_CONFLICTS_SQL,
    "run_aggregation_cycle": RUN_AGGREGATION_CYCLE_SQL,
    "entry_daily_summary": ENTRY_DAILY_SUMMARY_SQL,
    "top_entries_by_hour": TOP_ENTRIES_BY_HOUR_SQL,
    "top_referrers_by_partner": TOP_REFERRERS_BY_PARTNER_SQL,
    "country_audience_share": COUNTRY_AUDIENCE_SHARE_SQL,
    "buffering_by_location": BUFFERING_BY_LOCATION_SQL,
    "dvr_share_by_entry": DVR_SHARE_BY_ENTRY_SQL,
    "partner_viewing_daily": PARTNER_VIEWING_DAILY_SQL,
    "partner_hourly_peak": PARTNER_HOURLY_PEAK_SQL,
    "exact_unique_viewers": EXACT_UNIQUE_VIEWERS_SQL,
    "viewer_sessions": VIEWER_SESSIONS_SQL,
    "session_length_by_entry": SESSION_LENGTH_BY_ENTRY_SQL,
    "exits_after_buffering": EXITS_AFTER_BUFFERING_SQL,
    "report_entry_total_stored": REPORT_ENTRY_TOTAL_STORED_SQL,
    "audit_stored_rollup": AUDIT_STORED_ROLLUP_SQL,
    "withdraw_log_files": WITHDRAW_LOG_FILES_SQL,
    "report_entry_total_live": REPORT_ENTRY_TOTAL_LIVE_SQL,
    "report_entry_total_past": REPORT_ENTRY_TOTAL_PAST_SQL,
    "report_partner_total_live": REPORT_PARTNER_TOTAL_LIVE_SQL,
    "report_partner_total_past": REPORT_PARTNER_TOTAL_PAST_SQL,
    "report_entry_timeline": REPORT_ENTRY_TIMELINE_SQL,
    "report_entry_timeline_string": REPORT_ENTRY_TIMELINE_STRING_SQL,
    "report_entry_geo_timeline": REPORT_ENTRY_GEO_TIMELINE_SQL,
    "report_referrer_total": REPORT_REFERRER_TOTAL_SQL,
    "report_live_entries": REPORT_LIVE_ENTRIES_SQL,
    "range_peaks": RANGE_PEAKS_SQL,
}

# -- files, ledger and stored tables ------------------------------------------

_STAMP = "split_part(file_id, '-', -1)"
DATA_CLOCK = (f"(SELECT max(try_strptime({_STAMP}, '%Y%m%d%H%M%S')) FROM log_lines "
              f"WHERE regexp_full_match({_STAMP}, '[0-9]{{14}}'))")

REGISTER_LOG_FILES_SQL = f"""
SELECT coalesce(l.file_id, a.file_id) AS file_id,
       {_HOUR_ID.replace('file_id', 'coalesce(l.file_id, a.file_id)')} AS hour_id,
       l.file_id IS NOT NULL AS in_lines, a.file_id IS NOT NULL AS in_archive
FROM (SELECT DISTINCT file_id FROM log_lines) l FULL JOIN (SELECT DISTINCT file_id FROM log_archive) a
  ON l.file_id = a.file_id"""
PENDING_FILES_SQL = f"""
SELECT file_id, hour_id FROM ({REGISTER_LOG_FILES_SQL}) c
WHERE hour_id BETWEEN date_trunc('hour', {DATA_CLOCK}) - INTERVAL 9 HOUR AND {DATA_CLOCK}
  AND file_id NOT IN (SELECT file_id FROM file_ledger)"""
EXTEND_FILE_LEDGER_SQL = f"""
SELECT file_id, max(loaded_at) AS loaded_at FROM file_ledger GROUP BY file_id
UNION ALL
SELECT DISTINCT file_id, {DATA_CLOCK} FROM log_lines WHERE file_id NOT IN (SELECT file_id FROM file_ledger)"""
PRUNE_FILE_LEDGER_SQL = f"""
SELECT file_id, max(loaded_at) AS loaded_at FROM file_ledger
WHERE {_HOUR_ID} >= date_trunc('hour', {DATA_CLOCK}) - INTERVAL 9 HOUR
GROUP BY file_id"""
EXPIRE_ARCHIVED_LOGS_SQL = """
SELECT file_id, stored_at FROM log_archive
WHERE stored_at > (SELECT min(stored_at) + (max(stored_at) - min(stored_at)) / 2 FROM log_archive)"""

_HISTORY = """history AS (
  SELECT entry_id, event_time, plays, alive, coalesce(dvr_alive, 0) AS dvr_alive, bitrate, bitrate_count,
         buffer_time, written_at FROM rollup_history)"""
UPGRADE_ROLLUP_SCHEMA_SQL = f"WITH {_HISTORY} SELECT * FROM history"
UPSERT_HOURLY_ROLLUP_SQL = with_events(
    f"""SELECT entry_id, event_time, plays, alive, dvr_alive, bitrate, bitrate_count, buffer_time,
       {DATA_CLOCK} AS written_at FROM entry_hourly
    UNION ALL
    SELECT h.* FROM history h ANTI JOIN entry_hourly n USING (entry_id, event_time)""",
    f"{ENTRY_HOURLY_CTE},\n{_HISTORY}")


def _merged_hourly(delta_from: str) -> str:
    return f"""SELECT entry_id, event_time,
       CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(alive) AS BIGINT) AS alive,
       CAST(sum(dvr_alive) AS BIGINT) AS dvr_alive, CAST(sum(bitrate) AS BIGINT) AS bitrate,
       CAST(sum(bitrate_count) AS BIGINT) AS bitrate_count,
       CAST(sum(CAST(buffer_time AS DECIMAL(38,9))) AS DOUBLE) AS buffer_time,
       coalesce(max(CASE WHEN is_new THEN written_at END), max(written_at)) AS written_at
    FROM (SELECT *, false AS is_new FROM history
          UNION ALL
          SELECT entry_id, event_time, plays, alive, dvr_alive, bitrate, bitrate_count, buffer_time,
                 {DATA_CLOCK} AS written_at, true AS is_new FROM {delta_from})
    GROUP BY entry_id, event_time"""


MERGE_HOURLY_ROLLUP_SQL = with_events(_merged_hourly("entry_hourly"), f"{ENTRY_HOURLY_CTE},\n{_HISTORY}")
LOAD_NEW_FILES_SQL = with_events(
    _merged_hourly("new_hourly"),
    f"""{_HISTORY},
new_hourly AS (
  SELECT entry_id, date_trunc('hour', event_time) AS event_time, {MEASURE_SUMS}
  FROM events WHERE file_id NOT IN (SELECT file_id FROM file_ledger)
  GROUP BY entry_id, date_trunc('hour', event_time))""")
APPLY_ROLLUP_RETENTION_SQL = """
SELECT * FROM rollup_history
WHERE written_at + INTERVAL 36 HOUR > (SELECT max(written_at) FROM rollup_history)"""
INCREMENTAL_CYCLES_SQL = with_events(
    f"""SELECT hour_id, files, events,
       CAST(sum(plays) OVER (ORDER BY hour_id) AS BIGINT) AS total_plays,
       CAST(sum(alive) OVER (ORDER BY hour_id) AS BIGINT) AS total_alive
    FROM (SELECT c.hour_id, count(DISTINCT c.file_id) AS files, count(e.file_id) AS events,
                 coalesce(sum(e.plays), 0) AS plays, coalesce(sum(e.alive), 0) AS alive
          FROM (SELECT DISTINCT file_id, {_HOUR_ID} AS hour_id FROM log_lines) c
          LEFT JOIN events e USING (file_id)
          WHERE c.hour_id IS NOT NULL GROUP BY c.hour_id)""")
VALIDATE_REPORT_REQUESTS_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id,
    CASE WHEN report_type NOT IN ('ENTRY_TOTAL', 'PARTNER_TOTAL', 'ENTRY_TIME_LINE', 'ENTRY_GEO_TIME_LINE',
                                  'ENTRY_SYNDICATION_TOTAL', 'LIVE_ENTRIES') THEN 'unknown_type'
         WHEN (report_type IN ('ENTRY_TOTAL', 'ENTRY_TIME_LINE', 'ENTRY_GEO_TIME_LINE', 'ENTRY_SYNDICATION_TOTAL')
               OR (report_type = 'PARTNER_TOTAL' AND is_live)) AND entry_ids IS NULL THEN 'missing_entry_ids'
         WHEN (report_type IN ('ENTRY_TOTAL', 'ENTRY_TIME_LINE', 'ENTRY_GEO_TIME_LINE', 'ENTRY_SYNDICATION_TOTAL')
               OR (report_type = 'PARTNER_TOTAL' AND is_live))
              AND NOT regexp_full_match(entry_ids, '([A-Za-z0-9_]+,?)*') THEN 'bad_entry_ids'
         WHEN report_type = 'PARTNER_TOTAL' AND NOT is_live AND (partner_id IS NULL OR partner_id < 0)
              THEN 'bad_partner'
         WHEN (report_type = 'ENTRY_TOTAL' AND (from_time <= 0 OR to_time <= 0))
              OR (report_type = 'ENTRY_TIME_LINE' AND (from_time < 0 OR to_time < 0))
              OR (report_type = 'ENTRY_GEO_TIME_LINE' AND (from_time = 0 OR to_time = 0)) THEN 'bad_times'
    END AS reason
  FROM report_requests)"""

_STATE_10S = with_events(
    f"SELECT * FROM entry_10s WHERE event_time >= date_trunc('minute', {DATA_CLOCK}) - INTERVAL 5 MINUTE",
    ENTRY_10S_CTE)
_STATE_HOURLY = with_events(
    f"SELECT * FROM entry_hourly WHERE event_time >= date_trunc('hour', {DATA_CLOCK}) - INTERVAL 2 HOUR",
    ENTRY_HOURLY_CTE)

ORACLE_SQL.update({
    "register_log_files": REGISTER_LOG_FILES_SQL,
    "pending_files": PENDING_FILES_SQL,
    "extend_file_ledger": EXTEND_FILE_LEDGER_SQL,
    "prune_file_ledger": PRUNE_FILE_LEDGER_SQL,
    "expire_archived_logs": EXPIRE_ARCHIVED_LOGS_SQL,
    "load_new_files": LOAD_NEW_FILES_SQL,
    "incremental_cycles_by_hour": INCREMENTAL_CYCLES_SQL,
    "validate_report_requests": VALIDATE_REPORT_REQUESTS_SQL,
    "stream_events": LOGS_TO_EVENTS_SQL,
    "stream_entry_10s": ROLLUP_ENTRY_10S_SQL,
    "stream_location_10s": ROLLUP_LOCATION_10S_SQL,
    "stream_hourly_rollups": ROLLUP_ENTRY_HOURLY_SQL,
    "stream_referrer_hourly": ROLLUP_REFERRER_HOURLY_SQL,
    "stream_hourly_peaks": ROLLUP_ENTRY_HOURLY_PEAK_SQL,
    "stream_late_events": ROLLUP_ENTRY_HOURLY_SQL,
    "stream_partner_entries": ROLLUP_PARTNER_ENTRIES_SQL,
    "stream_evict_10s_state": _STATE_10S,
    "stream_evict_hourly_state": _STATE_HOURLY,
    "stream_aggregation_restartable": RUN_AGGREGATION_CYCLE_SQL,
})

BUILD_IP_RANGES_SQL = """
SELECT ip_from, coalesce(lead(ip_from) OVER (ORDER BY ip_from), 4294967296) AS ip_to, country_code, country_name,
       region, city, latitude, longitude, zip_code, time_zone
FROM ip_blocks"""
DERIVE_CITY_COORDINATES_SQL = """
SELECT country_name AS country, city, round(arg_min(latitude, ip_from), 4) AS latitude,
       round(arg_min(longitude, ip_from), 4) AS longitude
FROM ip_blocks WHERE country_name IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2"""
LOAD_COUNTRY_COORDINATES_SQL = "SELECT DISTINCT country, latitude, longitude FROM country_coords"

ORACLE_SQL.update({
    "build_ip_ranges": BUILD_IP_RANGES_SQL,
    "derive_city_coordinates": DERIVE_CITY_COORDINATES_SQL,
    "load_country_coordinates": LOAD_COUNTRY_COORDINATES_SQL,
})

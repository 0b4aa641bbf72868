"""The ingest job restated in DuckDB SQL, as an independent check.

``with_events(select)`` wraps a final SELECT in CTEs over the input tables
(registered as views under their names):

* ``lines``  - distinct (file_id, line_no, value)
* ``parsed`` - every line with its split parts, decoded request, beacon flag,
  typed fields, bucket and reject reason
* ``ranges`` - the geo blocks closed into [ip_from, ip_to)
* ``events`` - the located beacon events (the ingest job's output)
* ``rejects`` - lines with no event, with the reason
"""

from __future__ import annotations

LINE_RE = r'^([0-9.]+) \[([A-Za-z0-9_:/]+\s[+-][0-9]{4})\] "((?s:.+?))" ([0-9]{3}) "([^"]+)"'
BAD_ESCAPE_RE = r"%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)"
INT_RE = r"[+-]?[0-9]+"
DEC_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def form_decode(expr: str) -> str:
    """SQL: URL form decoding of ``expr``; NULL on a malformed escape."""
    return (f"(CASE WHEN regexp_matches({expr}, '{BAD_ESCAPE_RE}') THEN NULL "
            f"ELSE try(url_decode(replace({expr}, '+', ' '))) END)")


def strict_int(expr: str, sql_type: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{INT_RE}') THEN TRY_CAST({expr} AS {sql_type}) END)"


def strict_double(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '{DEC_RE}') AND isfinite(TRY_CAST({expr} AS DOUBLE)) "
            f"THEN TRY_CAST({expr} AS DOUBLE) END)")


def param(key: str) -> str:
    return f"(list_filter(pairs, lambda p: p.k = '{key}')[-1]).v"


def ratio(parts: str, den: str, k: int) -> str:
    return (f"(CASE WHEN ({den}) > 0 THEN floor({100.0 * k} * CAST({parts} AS DOUBLE) / CAST({den} AS DOUBLE) "
            f"+ 0.5) / 100.0 ELSE 0.0 END)")


def ipv4_number(expr: str) -> str:
    parts = [f"TRY_CAST(string_split({expr}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') AND {ok} "
            f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END)")


_P = param
_PARTNER = strict_int(f"coalesce({_P('event:partnerId')}, '0')", "INTEGER")
_BUFFER = strict_double(f"coalesce({_P('event:bufferTime')}, '0')")
_BITRATE = strict_int(f"coalesce({_P('event:bitrate')}, '-1')", "BIGINT")
_INDEX = strict_int(f"coalesce({_P('event:eventIndex')}, '0')", "INTEGER")
_TYPE = strict_int(f"coalesce({_P('event:eventType')}, '1')", "INTEGER")

EVENT_CTES = f"""
lines AS (SELECT DISTINCT file_id, line_no, value FROM log_lines),
s1 AS (
  SELECT file_id, line_no, value,
         regexp_matches(value, '{LINE_RE}') AS matched,
         regexp_extract(value, '{LINE_RE}', 1) AS ip,
         regexp_extract(value, '{LINE_RE}', 2) AS time_text,
         regexp_extract(value, '{LINE_RE}', 3) AS request,
         regexp_extract(value, '{LINE_RE}', 4) AS status_text
  FROM lines),
s2 AS (
  SELECT *,
         CASE WHEN matched AND regexp_matches(time_text, '^[0-9]{{2}}/')
              THEN timezone('UTC', try_strptime(regexp_replace(time_text, '\\s', ' ', 'g'),
                                                '%d/%b/%Y:%H:%M:%S %z')) END AS log_time,
         {form_decode('request')} AS dec_full
  FROM s1),
s3 AS (
  SELECT *,
         CASE WHEN dec_full IS NULL THEN request
              WHEN contains(dec_full, ' HTTP/') THEN regexp_extract(dec_full, '^((?s:.*)) HTTP/', 1)
              ELSE dec_full END AS decoded
  FROM s2),
s4 AS (
  SELECT *,
         contains(lower(decoded), 'service=livestats') AND contains(lower(decoded), 'action=collect') AS is_beacon
  FROM s3),
s5 AS (
  SELECT *,
         CASE WHEN is_beacon THEN list_filter(list_transform(string_split(decoded, '&'), lambda x: {{
              'k': CASE WHEN strpos(x, '=') > 0 THEN {form_decode("split_part(x, '=', 1)")} END,
              'v': CASE WHEN strpos(x, '=') > 0 THEN {form_decode("substr(x, strpos(x, '=') + 1)")} END}}),
              lambda p: p.k IS NOT NULL AND p.v IS NOT NULL) END AS pairs
  FROM s4),
s6 AS (
  SELECT *,
         coalesce({_P('event:entryId')}, 'N/A') AS entry_id,
         {_PARTNER} AS p_partner, {_BUFFER} AS p_buffer, {_BITRATE} AS p_bitrate,
         {_INDEX} AS p_index, {_TYPE} AS p_type,
         {_P('event:referrer')} AS p_referrer, {_P('event:startTime')} AS p_start
  FROM s5),
s7 AS (
  SELECT *,
         p_partner IS NULL AS bad1,
         p_partner IS NULL OR p_buffer IS NULL AS bad2,
         p_partner IS NULL OR p_buffer IS NULL OR p_bitrate IS NULL AS bad3,
         p_partner IS NULL OR p_buffer IS NULL OR p_bitrate IS NULL OR p_index IS NULL AS bad4,
         p_partner IS NULL OR p_buffer IS NULL OR p_bitrate IS NULL OR p_index IS NULL OR p_type IS NULL AS bad5
  FROM s6),
s8 AS (
  SELECT *,
         CASE WHEN bad1 THEN 0 ELSE p_partner END AS partner_id,
         CASE WHEN bad2 THEN 0.0 ELSE p_buffer END AS buffer_time,
         CASE WHEN bad3 OR p_bitrate < 0 THEN 0 ELSE p_bitrate END AS bitrate,
         CASE WHEN bad3 OR p_bitrate < 0 THEN 0 ELSE 1 END AS bitrate_count,
         CASE WHEN bad3 THEN 'N/A' ELSE coalesce(p_referrer, 'N/A') END AS referrer,
         CASE WHEN bad4 THEN 0 ELSE p_index END AS event_index,
         CASE WHEN bad5 THEN 1 ELSE p_type END AS event_type,
         CASE WHEN bad5 THEN 'bad_number' ELSE 'ok' END AS parse_status,
         CASE WHEN length(p_start) > 10 AND contains(p_start, ':')
                   AND contains(regexp_extract(p_start, ':((?s:[^:]*))$', 1), ' ')
              THEN {strict_int("regexp_extract(regexp_extract(p_start, ':((?s:[^:]*))$', 1), '^((?s:.*)) ', 1)", "INTEGER")}
         END AS s_raw
  FROM s7),
parsed AS (
  SELECT *,
         CAST(CASE WHEN parse_status = 'ok' AND event_type = 1 AND event_index = 1 THEN 1 ELSE 0 END AS BIGINT) AS plays,
         CAST(CASE WHEN parse_status = 'ok' AND event_type = 1 AND event_index > 1 THEN 1 ELSE 0 END AS BIGINT) AS alive,
         CAST(CASE WHEN parse_status = 'ok' AND event_type <> 1 AND event_index > 1 THEN 1 ELSE 0 END AS BIGINT) AS dvr_alive,
         CAST(5 - (CASE WHEN parse_status = 'ok' THEN coalesce(s_raw, 5) ELSE 5 END) % 10 AS INTEGER) AS offset_seconds,
         CASE WHEN NOT matched THEN 'unmatched' WHEN NOT is_beacon THEN 'not_beacon'
              WHEN log_time IS NULL THEN 'bad_time' END AS reason
  FROM s8),
timed AS (
  SELECT *,
         make_timestamp(CAST((epoch(log_time) + offset_seconds
                              - (((CAST(epoch(log_time) AS BIGINT) + offset_seconds) % 10) + 10) % 10) AS BIGINT)
                        * 1000000) AS event_time
  FROM parsed WHERE reason IS NULL),
ranges AS (
  SELECT ip_from, coalesce(lead(ip_from) OVER (ORDER BY ip_from), 4294967296) AS ip_to,
         country_name, city, latitude, longitude
  FROM ip_blocks),
located AS (
  SELECT t.*, {ipv4_number('t.ip')} AS ip_number FROM timed t),
events AS (
  SELECT l.file_id, l.line_no, l.event_time, l.partner_id, l.entry_id,
         coalesce(r.country_name, 'N/A') AS country, coalesce(r.city, 'N/A') AS city,
         l.referrer, l.plays, l.alive, l.dvr_alive, CAST(l.bitrate AS BIGINT) AS bitrate,
         CAST(l.bitrate_count AS BIGINT) AS bitrate_count, l.buffer_time, l.ip, l.parse_status,
         l.ip_number
  FROM located l LEFT JOIN ranges r ON l.ip_number >= r.ip_from AND l.ip_number < r.ip_to),
rejects AS (
  SELECT file_id, line_no, value, reason FROM parsed WHERE reason IS NOT NULL)
"""

# Exact decimal sums of buffering, as the rollups compute them.
BUFFER_SUM = "CAST(sum(CAST(buffer_time AS DECIMAL(38,9))) AS DOUBLE)"
MEASURE_SUMS = ("CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(alive) AS BIGINT) AS alive, "
                "CAST(sum(dvr_alive) AS BIGINT) AS dvr_alive, CAST(sum(bitrate) AS BIGINT) AS bitrate, "
                f"CAST(sum(bitrate_count) AS BIGINT) AS bitrate_count, {BUFFER_SUM} AS buffer_time")


def with_events(select: str, extra_ctes: str = "") -> str:
    """A full statement: the event CTEs, optional further CTEs, then ``select``."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {EVENT_CTES.strip()}{more}\n{select}"


ENTRY_10S_CTE = f"""entry_10s AS (
  SELECT entry_id, event_time, {MEASURE_SUMS} FROM events GROUP BY entry_id, event_time)"""
ENTRY_HOURLY_CTE = f"""entry_hourly AS (
  SELECT entry_id, date_trunc('hour', event_time) AS event_time, {MEASURE_SUMS}
  FROM events GROUP BY entry_id, date_trunc('hour', event_time))"""
PEAKS_CTE = """peaks AS (
  SELECT entry_id, date_trunc('hour', event_time) AS event_time,
         CAST(max(alive) AS BIGINT) AS audience, CAST(max(dvr_alive) AS BIGINT) AS dvr_audience
  FROM entry_10s GROUP BY entry_id, date_trunc('hour', event_time))"""


def indicators_sql(prefix: str = "") -> str:
    """SQL select list of the report indicators over summed measure columns."""
    p = prefix
    beats = f"({p}plays + {p}alive + {p}dvr_alive)"
    return (f"CAST({p}plays AS BIGINT) AS plays, CAST({p}alive AS BIGINT) AS audience, "
            f"CAST({p}dvr_alive AS BIGINT) AS dvr_audience, "
            f"CAST(10 * ({p}alive + {p}dvr_alive) AS BIGINT) AS seconds_viewed, "
            f"{ratio(p + 'buffer_time', beats, 6)} AS buffer_time, "
            f"{ratio(p + 'bitrate', p + 'bitrate_count', 1)} AS avg_bitrate")

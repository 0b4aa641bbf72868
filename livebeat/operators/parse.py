"""From raw access-log lines to typed beacon fields.

Every step is a per-line column expression, so a whole file parses in one
whole-stage-codegen pass with no Python on the executors. Steps add columns;
``parse_lines`` chains them for the ingest job and for streams.

Columns of a step are built once. Their thousands of parts take seconds to put
together, which a stream would otherwise spend again on every micro-batch.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, functions as F

from livebeat.functions import (
    floor10, form_decode, log_timestamp, strict_double, strict_int,
)

# Line shape: address, bracketed time, quoted request, status, one non-empty
# quoted field, then anything. The request is the shortest text that lets the
# rest match: mostly all up to the next quote, which is tried first.
LINE_PATTERN = (
    r'^([0-9.]+) \[([A-Za-z0-9_:/]+\s[+-][0-9]{4})\] '
    r'"([^"]++(?=" [0-9]{3} "[^"]++")|(?s:.+?))" ([0-9]{3}) "([^"]+)"'
)

# Beacon markers looked for in the lower-cased decoded request.
BEACON_SERVICE = "service=livestats"
BEACON_ACTION = "action=collect"

# Player parameters and the text used when one is absent.
ENTRY_KEY, ENTRY_DEFAULT = "event:entryId", "N/A"
PARTNER_KEY, PARTNER_DEFAULT = "event:partnerId", "0"
BUFFER_KEY, BUFFER_DEFAULT = "event:bufferTime", "0"
BITRATE_KEY, BITRATE_DEFAULT = "event:bitrate", "-1"
REFERRER_KEY, REFERRER_DEFAULT = "event:referrer", "N/A"
INDEX_KEY, INDEX_DEFAULT = "event:eventIndex", "0"
TYPE_KEY, TYPE_DEFAULT = "event:eventType", "1"
START_KEY = "event:startTime"

LIVE_EVENT_TYPE = 1


# Separator used to carry the four captured parts out of one regex run. The
# request goes last, so a separator inside it cannot shift the other parts. One
# more in front tells a captured line from one that was left as it is.
_SEP = "\u0001"


def _with_passes(df: DataFrame, passes: tuple[dict[str, Column], ...]) -> DataFrame:
    """Add columns pass by pass; each may use those of the passes before it."""
    for columns in passes:
        df = df.withColumns(columns)
    return df


@cache
def _line_columns() -> tuple[dict[str, Column], ...]:
    value, captured = F.col("value"), F.col("_captured")

    def part(i: int) -> Column:
        return F.when(F.col("matched"), F.col("_parts")[i])

    return (
        {"_captured": F.regexp_replace(value, LINE_PATTERN + r"(?s:.*)$", f"{_SEP}$1{_SEP}$2{_SEP}$4{_SEP}$3")},
        # A line of this shape begins with its address, never with a separator.
        {"matched": captured.startswith(_SEP) & ~value.startswith(_SEP), "_parts": F.split(captured, _SEP, 5)},
        {"ip": part(1), "log_time": log_timestamp(part(2)), "status": part(3).cast("int"), "request": part(4)},
    )


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``matched``, ``ip``, ``log_time``, ``request`` and ``status``.

    The line pattern runs once, both to test and to capture all four parts.
    """
    return _with_passes(lines, _line_columns()).drop("_captured", "_parts")


def _decode_request(request: Column) -> Column:
    """Decode the whole request, then cut before its last ' HTTP/'.

    A malformed escape leaves the raw request, uncut.
    """
    decoded = form_decode(request)
    cut = F.regexp_extract(decoded, r"^((?s).*) HTTP/", 1)
    return F.when(decoded.isNull(), request).when(decoded.contains(" HTTP/"), cut).otherwise(decoded)


def _pairs(decoded: Column) -> Column:
    """Split at '&' and the first '=' and decode both sides again.

    Pieces without '=' or with a malformed escape on either side are dropped.
    """
    def pair(piece: Column) -> Column:
        eq = F.instr(piece, "=")
        return F.struct(
            F.when(eq > 0, form_decode(F.substring_index(piece, "=", 1))).alias("k"),
            F.when(eq > 0, form_decode(piece.substr(eq + 1, F.length(piece)))).alias("v"),
        )

    return F.filter(F.transform(F.split(decoded, "&"), pair),
                    lambda kv: kv["k"].isNotNull() & kv["v"].isNotNull())


def pairs_to_map(pairs: Column) -> Column:
    """A map of the pairs in which a later pair replaces an earlier one."""
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(pairs, empty, lambda acc, kv: F.map_concat(
        F.map_filter(acc, lambda k, _v: k != kv["k"]), F.create_map(kv["k"], kv["v"])))


@cache
def _request_columns() -> tuple[dict[str, Column], ...]:
    lowered = F.lower(F.col("decoded"))
    return ({"decoded": _decode_request(F.col("request"))},
            {"is_beacon": lowered.contains(BEACON_SERVICE) & lowered.contains(BEACON_ACTION)},
            {"pairs": F.when(F.col("is_beacon"), _pairs(F.col("decoded")))})


def extract_request_params(df: DataFrame) -> DataFrame:
    """Add ``decoded``, ``is_beacon`` and ``pairs`` (the decoded parameters of
    beacons, in request order) to matched lines."""
    return _with_passes(df, _request_columns())


def with_params_map(df: DataFrame) -> DataFrame:
    """Add ``params``: the parameters as a map, the last of a repeated key winning."""
    return df.withColumn("params", pairs_to_map(F.col("pairs")))


# The parameters a beacon's fields are read from, and the column each lands in.
FIELD_KEYS = {ENTRY_KEY: "p_entry", PARTNER_KEY: "p_partner", BUFFER_KEY: "p_buffer",
              BITRATE_KEY: "p_bitrate", REFERRER_KEY: "p_referrer", INDEX_KEY: "p_index",
              TYPE_KEY: "p_type", START_KEY: "p_start"}


def _plain_field(key: str) -> Column:
    """The last value of ``key`` in a decoded request without escapes, or null."""
    query = F.concat(F.lit("&"), F.col("decoded"))
    rest = F.substring_index(query, f"&{key}=", -1)  # the whole query if it lacks the key
    return F.when(rest != query, F.replace(F.substring_index(rest, "&", 1), F.lit("+"), F.lit(" ")))


@cache
def _fields_text() -> Column:
    """The last value of each field parameter.

    Where nothing is left to decode, as in most requests, each value is cut from
    the text; else one pass over the decoded pairs finds them.
    """
    start = F.struct(*[F.lit(None).cast("string").alias(c) for c in FIELD_KEYS.values()])

    def step(acc: Column, kv: Column) -> Column:
        return F.struct(*[F.when(kv["k"] == F.lit(key), kv["v"]).otherwise(acc[c]).alias(c)
                          for key, c in FIELD_KEYS.items()])

    plain = F.struct(*[_plain_field(key).alias(column) for key, column in FIELD_KEYS.items()])
    return F.when(F.col("is_beacon") & ~F.col("decoded").contains("%"), plain).otherwise(
        F.aggregate(F.col("pairs"), start, step))


def with_fields_text(df: DataFrame) -> DataFrame:
    """Add ``_fields``: the last value of each field parameter."""
    return df.withColumn("_fields", _fields_text())


def _param(key: str, default: str | None = None) -> Column:
    """The last value given for ``key``, or ``default``."""
    value = F.col("_fields")[FIELD_KEYS[key]]
    return value if default is None else F.coalesce(value, F.lit(default))


@cache
def _beacon_columns() -> tuple[dict[str, Column], ...]:
    partner = strict_int(_param(PARTNER_KEY, PARTNER_DEFAULT), "int")
    buffer = strict_double(_param(BUFFER_KEY, BUFFER_DEFAULT))
    bitrate = strict_int(_param(BITRATE_KEY, BITRATE_DEFAULT), "bigint")
    index = strict_int(_param(INDEX_KEY, INDEX_DEFAULT), "int")
    event_type = strict_int(_param(TYPE_KEY, TYPE_DEFAULT), "int")

    bad_partner = partner.isNull()
    bad_buffer = bad_partner | buffer.isNull()
    bad_bitrate = bad_buffer | bitrate.isNull()
    bad_index = bad_bitrate | index.isNull()
    bad_type = bad_index | event_type.isNull()

    ok_rate = ~bad_bitrate & (bitrate >= 0)
    idx = F.col("event_index")
    live = F.col("event_type") == LIVE_EVENT_TYPE
    ok = F.col("parse_status") == "ok"

    def flag(cond: Column) -> Column:
        return F.when(ok & cond, F.lit(1)).otherwise(F.lit(0)).cast("long")

    return (
        {
            "entry_id": _param(ENTRY_KEY, ENTRY_DEFAULT),
            "partner_id": F.when(bad_partner, F.lit(0)).otherwise(partner),
            "buffer_time": F.when(bad_buffer, F.lit(0.0)).otherwise(buffer),
            "bitrate": F.when(ok_rate, bitrate).otherwise(F.lit(0)).cast("long"),
            "bitrate_count": F.when(ok_rate, F.lit(1)).otherwise(F.lit(0)).cast("long"),
            "referrer": F.when(bad_bitrate, F.lit(REFERRER_DEFAULT)).otherwise(_param(REFERRER_KEY, REFERRER_DEFAULT)),
            "event_index": F.when(bad_index, F.lit(0)).otherwise(index),
            "event_type": F.when(bad_type, F.lit(LIVE_EVENT_TYPE)).otherwise(event_type),
            "parse_status": F.when(bad_type, F.lit("bad_number")).otherwise(F.lit("ok")),
        },
        {"plays": flag(live & (idx == 1)), "alive": flag(live & (idx > 1)),
         "dvr_alive": flag(~live & (idx > 1))},
    )


def beacon_fields(df: DataFrame) -> DataFrame:
    """Typed fields and flags of each beacon.

    Fields are read in a fixed order; the first bad number stops the reading,
    so that field and every later one keep its default and the row is tagged
    ``bad_number``. The flags come last and stay 0 on such rows.
    """
    return _with_passes(df.transform(with_fields_text), _beacon_columns())


def heartbeat_offset(start_time: Column, parse_status: Column) -> Column:
    """Seconds that centre a player's beat in its 10-second bucket.

    ``s`` is the text between the last ':' and the last space of the player's
    start time, read as an integer; it is 5 when absent or unreadable.
    """
    tail = F.substring_index(start_time, ":", -1)
    seconds_text = F.when(
        (F.length(start_time) > 10) & (F.instr(start_time, ":") > 0) & (F.instr(tail, " ") > 0),
        F.regexp_extract(tail, r"^((?s).*) ", 1),
    )
    s = F.coalesce(strict_int(seconds_text, "int"), F.lit(5))
    s = F.when(parse_status == "ok", s).otherwise(F.lit(5))
    return (F.lit(5) - (s % F.lit(10))).cast("int")


@cache
def _bucket_columns() -> tuple[dict[str, Column], ...]:
    return ({"offset_seconds": heartbeat_offset(_param(START_KEY), F.col("parse_status"))},
            {"event_time": floor10(F.col("log_time"), F.col("offset_seconds"))})


def align_heartbeats(df: DataFrame) -> DataFrame:
    """Add ``offset_seconds`` and ``event_time`` (the beat's 10-second bucket)."""
    return _with_passes(df, _bucket_columns())


@cache
def reject_reason() -> Column:
    """Why a line yields no event; null for events."""
    return (F.when(~F.col("matched"), F.lit("unmatched"))
            .when(~F.col("is_beacon"), F.lit("not_beacon"))
            .when(F.col("log_time").isNull(), F.lit("bad_time")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """All per-line parsing steps; adds ``reason`` (null for events)."""
    return (lines
            .transform(split_log_lines)
            .transform(extract_request_params)
            .transform(beacon_fields)
            .transform(align_heartbeats)
            .withColumn("reason", reject_reason()))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): repeated rows are copies of one line.

    Applied after parsing and projection, so the shuffle moves narrow parsed
    rows instead of raw text. Deduplicating by key (not by whole row) also
    keeps filters on parsed columns above the dedup: pushed below it, Catalyst
    would inline the parsing expressions into the predicate.
    """
    return df.dropDuplicates(["file_id", "line_no"])

"""Column expressions used by the jobs; all run inside the JVM."""

from livebeat.functions.numbers import ipv4_number, ratio, strict_double, strict_int
from livebeat.functions.times import (
    epoch_seconds, floor10, floor10_seconds, floor_hour, floor_minute, from_epoch,
    log_timestamp,
)
from livebeat.functions.urls import form_decode, has_bad_escape

__all__ = [
    "epoch_seconds", "floor10", "floor10_seconds", "floor_hour", "floor_minute",
    "form_decode", "from_epoch", "has_bad_escape", "ipv4_number", "log_timestamp",
    "ratio", "strict_double", "strict_int",
]

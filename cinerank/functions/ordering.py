"""Ordering keys that keep "latest wins" aggregations hash-based.

Picking the latest event per key by ``(rated_at, event_id)`` with a struct
comparison forces Spark onto sort-based aggregation.  Packing the pair into a
single DECIMAL(38,0) keeps the aggregation buffer fixed-width, so Spark uses a
hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 10^20 exceeds the widest shifted event_id (2^64 - 1 < 1.9e19), and the
# largest timestamp in microseconds (about 2.5e17, year 9999) times 10^20
# still fits in 38 digits.
_SHIFT = "CAST(100000000000000000000 AS DECIMAL(38,0))"
# Moves any signed 64-bit event_id into 0 .. 2^64 - 1, preserving order.
_OFFSET = "CAST(9223372036854775808 AS DECIMAL(38,0))"


def time_then_id_key(ts: str = "rated_at", event_id: str = "event_id") -> Column:
    """A DECIMAL(38,0) that orders rows by ``ts`` and then by ``event_id``."""
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return micros * F.expr(_SHIFT) + (F.col(event_id).cast("decimal(38,0)") + F.expr(_OFFSET))


# An action in one number: the time, 64 bits of event_id, 3 bits of stars. Times up to the year 20000 fit.
_BELOW_TIME = "CAST(147573952589676412928 AS DECIMAL(38,0))"
_EIGHT = "CAST(8 AS DECIMAL(38,0))"


def packed_action(stars: Column, ts: str = "rated_at", event_id: str = "event_id") -> Column:
    """A DECIMAL(38,0) that orders actions like :func:`time_then_id_key` and holds all of them: the greatest is the latest."""
    wide = [c.cast("decimal(38,0)") for c in (F.unix_micros(F.col(ts)), F.col(event_id), stars)]
    return wide[0] * F.expr(_BELOW_TIME) + ((wide[1] + F.expr(_OFFSET)) * F.expr(_EIGHT) + wide[2])


def action_stars(packed: str = "k") -> Column:
    """The stars of a packed action."""
    return F.pmod(F.col(packed), F.expr(_EIGHT)).cast("int")


def action_time(packed: str = "k") -> Column:
    """The time of a packed action."""
    return F.expr(f"timestamp_micros(({packed} - pmod({packed}, {_BELOW_TIME})) div {_BELOW_TIME})")


def action_event_id(packed: str = "k") -> Column:
    """The event_id of a packed action."""
    return F.expr(f"(pmod({packed}, {_BELOW_TIME}) - pmod({packed}, {_EIGHT}) - {_OFFSET} * {_EIGHT}) div {_EIGHT}")

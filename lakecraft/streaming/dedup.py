"""Letting records through once while they arrive, with a memory that forgets.

Records that arrive within a bound after their event are compared with those
seen before; later ones are reported as late. A watermark on the event time
removes from the state whatever can no longer arrive in time, so the state
holds the events of the bound and no more, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecraft.functions.times import epoch_micros
from lakecraft.streaming.state import run_updates, start_quarantine


def is_late(event: str, arrival: str, days: int) -> Column:
    """Whether a record arrived more than ``days`` times 24 hours after its event."""
    return epoch_micros(F.col(arrival)) - epoch_micros(F.col(event)) > F.lit(days * 86_400_000_000)


def start_dedup(
    stream: DataFrame, key: Sequence[str], event: str, arrival: str, days: int, sink: str, late_sink: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start two streams: timely records, once per ``key`` with the earliest arrival, and late ones as they are.

    ``event``, one of the key's columns, and ``arrival`` are zone-less timestamps; records arrive in the order of
    ``arrival``, apart from those of one micro-batch. The first sink gets each record again when a copy of it
    arrives, unchanged, so readers take one row per key (``current_state``).
    """
    # Watermarks need an instant; the calendar fields give one that no time zone moves.
    timed = stream.withColumn("_at", F.timestamp_micros(epoch_micros(F.col(event)))).withWatermark("_at", f"{days * 86_400 + 1} seconds")
    late = is_late(event, arrival, days)
    once = timed.where(~late).groupBy("_at", *key).agg(F.min(arrival).alias(arrival)).drop("_at")
    return [
        run_updates(once, sink, f"{checkpoint}/timely", available_now),
        start_quarantine(stream.where(late), late_sink, f"{checkpoint}/late", available_now),
    ]

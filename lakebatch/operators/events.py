"""Turning landed activity lines into one row per event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.functions.time import event_time_utc
from lakebatch.sources.landing import landing_rank


def event_number(event_id: str | Column = "event_id") -> Column:
    """The event id (a digit string) as a number, for ordering ties between events."""
    c = F.col(event_id) if isinstance(event_id, str) else event_id
    return c.try_cast("decimal(38,0)")


def unique_events(lines: DataFrame, columns: dict[str, Column | str], *, timed: bool = True) -> DataFrame:
    """One row per ``event_id`` from landed lines, with the requested columns.

    Repeated lines and re-fetched copies of an event normally agree on every field except the
    file they came from. When they do not, the copy from the earliest file (by the day and hour
    in its name, an original before its re-fetch, then the name) is kept, so the choice is
    deterministic. The projection and the time filter happen before the shuffle, so only the
    needed (nested) columns are read and each map task reduces its own rows first (partial
    aggregation).

    With ``timed`` (the default) the result also has ``event_time`` (UTC, without zone) and
    ``event_date``, and events without a valid time are left out.

    Filters on other fields (an event type, say) belong after this step: applied to the lines
    first, they could pick a different copy of an event whose copies disagree.
    """
    cols = {name: (F.col(c) if isinstance(c, str) else c) for name, c in columns.items()}
    cols.pop("event_id", None)
    names = list(cols)
    # Flat columns first, so only the needed (nested) fields are read from the files.
    flat = {"event_id": F.col("event_id"), "_source_file": F.col("source_file"), **cols}
    if timed:
        flat["_created_at"] = F.col("created_at")
    projected = lines.where(F.col("event_id").isNotNull()).select(*[c.alias(n) for n, c in flat.items()])
    if timed:
        projected = projected.withColumn("event_time", event_time_utc("_created_at")).where(
            F.col("event_time").isNotNull()
        ).withColumn("event_date", F.to_date("event_time"))
        names += ["event_time", "event_date"]
    first_file = landing_rank("_source_file")
    keyed = projected.select("event_id", first_file.alias("_first"), F.struct(*[F.col(n) for n in names]).alias("_e"))
    return keyed.groupBy("event_id").agg(F.min_by("_e", "_first").alias("_e")).select("event_id", "_e.*")

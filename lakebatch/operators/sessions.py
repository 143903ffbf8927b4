"""Gap-based sessions that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.session import checkpoint_dir


def assign_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
                    bucket: str = "hour", out: str = "session_start", materialize: bool = True) -> DataFrame:
    """Add ``out``: the start time of the session each event belongs to.

    Per ``key``, events in ``ts`` order form sessions; a new session starts when the gap since
    the key's previous event exceeds ``gap_seconds`` (a gap of exactly ``gap_seconds`` stays in
    the session).

    A plain window over each key would put all events of a busy key (a bot account, say) in
    one task. Instead events are windowed per (key, time bucket); each bucket is summarised
    to (first, last, last inner session start), and only those small summaries are ordered per
    key to carry the open session across bucket boundaries.

    The events feed both the per-event windows and the bucket summaries; with ``materialize``
    they are checkpointed first (into ``spark.checkpoint.dir``) so their upstream work, such as
    scanning and de-duplicating, runs once.
    """
    if materialize:
        checkpoint_dir(events.sparkSession)
        events = events.checkpoint()
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    b = "_lb_bucket"
    e = events.withColumn(b, F.date_trunc(bucket, F.col(ts)))
    w_in = Window.partitionBy(key, b).orderBy(ts)
    prev = F.lag(ts).over(w_in)
    e = e.withColumn("_lb_prev", prev)
    e = e.withColumn(
        "_lb_inner_start",
        F.when(F.col("_lb_prev").isNotNull() & (F.col(ts) > F.col("_lb_prev") + gap), F.col(ts)),
    )
    # Last session start inside the bucket at or before each event (range frame: ties included).
    e = e.withColumn(
        "_lb_run_start",
        F.max("_lb_inner_start").over(w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    summary = e.groupBy(key, b).agg(
        F.min(ts).alias("_lb_first"),
        F.max(ts).alias("_lb_last"),
        F.max("_lb_inner_start").alias("_lb_last_inner"),
    )
    w_key = Window.partitionBy(key).orderBy(b)
    prev_last = F.lag("_lb_last").over(w_key)
    summary = summary.withColumn(
        "_lb_first_starts",
        prev_last.isNull() | (F.col("_lb_first") > prev_last + gap),
    )
    summary = summary.withColumn(
        "_lb_bucket_last_start",
        F.coalesce(F.col("_lb_last_inner"), F.when(F.col("_lb_first_starts"), F.col("_lb_first"))),
    )
    carried = F.max("_lb_bucket_last_start").over(w_key.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        key, b,
        F.when(F.col("_lb_first_starts"), F.col("_lb_first")).otherwise(carried).alias("_lb_entry"),
    )
    return (
        e.join(summary, [key, b])
        .withColumn(out, F.coalesce(F.col("_lb_run_start"), F.col("_lb_entry")))
        .drop(b, "_lb_prev", "_lb_inner_start", "_lb_run_start", "_lb_entry")
    )

"""Alerts to maintainers about issues and pull requests that nobody reacts to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakebatch.functions.time import event_time_utc
from lakebatch.operators.events import event_number
from lakebatch.streaming.activity import compact_state, first_copies, landing_stream, run_stream, write_trigger
from lakebatch.tables import existing_table

ITEM_EVENTS = ("IssuesEvent", "PullRequestEvent")
ANSWER_EVENTS = ("IssueCommentEvent", "PullRequestReviewEvent")


def unanswered_items(spark: SparkSession, src_dir: str, table_dir: str, checkpoint_dir: str, *,
                     max_files: int = 24, available_now: bool = True) -> StreamingQuery:
    """Keep track of which opened issues and pull requests had a reaction within 24 hours.

    A reaction is a comment or review by someone else, or the closing by anyone. ``table_dir`` holds three
    tables. ``facts`` has the openings and reactions by day. ``items`` has the items opened on each day, and
    whether they were answered; a trigger works out anew only the days that its openings and reactions
    belong to, so a line counts however late it lands. ``clock`` has the latest event time of each trigger.
    All are written to partitions that a retry replaces. Read the alerts with ``read_unanswered_items``.
    """
    events = first_copies(landing_stream(spark, src_dir, max_files), {
        "event_type": "type", "actor_id": "actor.id", "repo_id": "repo.id", "created_at": "created_at",
        "number": "payload.number", "action": "payload.action", "title": "payload.title",
    })

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("is_new").withColumn("event_time", event_time_utc("created_at")).where("event_time is not null").persist()
        try:
            write_trigger(new.agg(F.max("event_time").alias("latest")), batch_id, f"{table_dir}/clock")
            about_item, answers = F.col("event_type").isin(*ITEM_EVENTS), F.col("event_type").isin(*ANSWER_EVENTS)
            kind = F.when(about_item & F.col("action").isin("opened", "closed"), F.col("action")).when(answers, F.lit("answered"))
            facts = new.withColumn("kind", kind).where("kind is not null and repo_id is not null and number is not null").select(
                "repo_id", "number", "kind", "event_time", "event_id", "actor_id", "title", F.to_date("event_time").alias("day")
            )
            write_trigger(facts, batch_id, f"{table_dir}/facts", "day")
            # one value for each day that the trigger's files tell about
            days = {row.day for row in facts.select("day").distinct().collect()}
        finally:
            new.unpersist()
        if days:
            _update_items(spark, table_dir, days | {day - dt.timedelta(days=1) for day in days})

    writer = events.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    with compact_state(spark):
        return run_stream(writer, available_now)


def _update_items(spark: SparkSession, table_dir: str, days: set[dt.date]) -> None:
    """Write the items opened on ``days`` again, from the facts of those days and the days after them."""
    facts = existing_table(spark, f"{table_dir}/facts")
    opened = facts.where((F.col("kind") == "opened") & F.col("day").isin(sorted(days))).groupBy("repo_id", "number", "day").agg(
        F.min(F.struct("event_time", event_number().alias("no"), "event_id", "actor_id", "title")).alias("opening")
    )
    until = sorted(days | {day + dt.timedelta(days=1) for day in days})
    reactions = facts.where((F.col("kind") != "opened") & F.col("day").isin(until)).select(
        "repo_id", "number", F.struct("kind", "event_time", "actor_id").alias("reaction")
    )
    waited = F.col("reaction.event_time") - F.col("opening.event_time")
    counts = waited.between(F.expr("INTERVAL 0 HOURS"), F.expr("INTERVAL 24 HOURS")) & (
        (F.col("reaction.kind") == "closed") | (F.col("reaction.actor_id") != F.col("opening.actor_id"))
    )
    items = opened.join(reactions, ["repo_id", "number"], "left").groupBy("repo_id", "number", "day", "opening").agg(
        F.coalesce(F.max(counts), F.lit(False)).alias("answered")
    )
    items.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table_dir}/items")


def read_unanswered_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Items without a reaction whose 24 hours have ended by the latest event; the earliest opening counts."""
    items = existing_table(spark, f"{table_dir}/items")
    if items is None:
        return spark.createDataFrame([], "repo_id long, number long, opened_at timestamp_ntz, opened_by long, title string")
    first = items.groupBy("repo_id", "number").agg(F.min(F.struct("opening", "answered")).alias("item")).select("repo_id", "number", "item.*")
    # one row: the time up to which events have landed
    clock = spark.read.parquet(f"{table_dir}/clock").agg(F.max("latest").alias("latest"))
    due = F.col("opening.event_time") + F.expr("INTERVAL 24 HOURS") <= F.col("latest")
    return first.where(~F.col("answered")).join(F.broadcast(clock), due).select(
        "repo_id", "number", F.col("opening.event_time").alias("opened_at"), F.col("opening.actor_id").alias("opened_by"), "opening.title"
    )

"""Activity analytics over landed events.

Every report here starts from the landed lines (one row per line, including repeats,
re-fetched copies and unparseable lines) and works on one row per event id
(``lakebatch.operators.events.unique_events``). Dates and hours are UTC and come from the
event's own time, never from the file the line landed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.functions.text import is_bot_login
from lakebatch.functions.time import event_time_utc, hour_start
from lakebatch.operators.events import event_number, unique_events
from lakebatch.operators.ranking import top_k_per_group
from lakebatch.operators.sessions import assign_sessions
from lakebatch.sources.landing import name_day, name_hour

# The event types of the activity feed, in the column order of the daily pivot.
EVENT_TYPES = [
    "PushEvent", "CreateEvent", "WatchEvent", "PullRequestEvent", "IssueCommentEvent",
    "IssuesEvent", "DeleteEvent", "ForkEvent", "PullRequestReviewEvent", "ReleaseEvent",
    "GollumEvent", "MemberEvent", "PublicEvent",
]


def events_per_type_per_day(lines: DataFrame) -> DataFrame:
    """Events and distinct repositories per UTC day and event type."""
    ev = unique_events(lines, {"event_type": "event_type", "repo_id": "repo.id"})
    return ev.groupBy("event_date", "event_type").agg(
        F.count("*").alias("n_events"), F.countDistinct("repo_id").alias("n_repos")
    )


def hourly_event_counts(lines: DataFrame) -> DataFrame:
    """Events and distinct actors per UTC hour of event time."""
    ev = unique_events(lines, {"actor_id": "actor.id"})
    return ev.groupBy(hour_start("event_time").alias("event_hour")).agg(
        F.count("*").alias("n_events"), F.countDistinct("actor_id").alias("n_actors")
    )


def distinct_actors_per_day(lines: DataFrame) -> DataFrame:
    """Exact daily active actors, bot actors among them, and events."""
    ev = unique_events(lines, {"actor_id": "actor.id", "login": "actor.login"})
    return ev.groupBy("event_date").agg(
        F.countDistinct("actor_id").alias("n_actors"),
        F.countDistinct(F.when(is_bot_login("login"), F.col("actor_id"))).alias("n_bot_actors"),
        F.count("*").alias("n_events"),
    )


def bot_activity_share(lines: DataFrame) -> DataFrame:
    """Share of each day's events made by automated accounts."""
    ev = unique_events(lines, {"login": "actor.login"})
    return ev.groupBy("event_date").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.coalesce(is_bot_login("login"), F.lit(False))).alias("n_bot_events"),
    ).withColumn("bot_share", F.col("n_bot_events") / F.col("n_events"))


def top_repos_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest repositories of each UTC day, ties by smaller repository id.

    The name shown is the one on the repository's latest event that day.
    """
    ev = unique_events(lines, {"repo_id": "repo.id", "repo_name": "repo.name"})
    per_repo = ev.groupBy("event_date", "repo_id").agg(
        F.count("*").alias("n_events"),
        F.max_by("repo_name", F.struct("event_time", event_number("event_id"))).alias("repo_name"),
    )
    ranked = top_k_per_group(
        per_repo, ["event_date"], [F.desc("n_events"), F.asc_nulls_last("repo_id")], k
    )
    return ranked.select("event_date", F.col("rank").cast("int"), "repo_id", "repo_name", "n_events")


def top_actors_per_repo(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most active actors of every repository, ties by smaller actor id."""
    ev = unique_events(lines, {"repo_id": "repo.id", "actor_id": "actor.id", "login": "actor.login"})
    per_actor = ev.groupBy("repo_id", "actor_id").agg(
        F.count("*").alias("n_events"),
        F.max_by("login", F.struct("event_time", event_number("event_id"))).alias("actor_login"),
    )
    ranked = top_k_per_group(
        per_actor, ["repo_id"], [F.desc("n_events"), F.asc_nulls_last("actor_id")], k
    )
    return ranked.select("repo_id", F.col("rank").cast("int"), "actor_id", "actor_login", "n_events")


def latest_event_per_repo(lines: DataFrame) -> DataFrame:
    """Each repository's most recent event (ties by larger event id) and its event count."""
    ev = unique_events(lines, {"repo_id": "repo.id", "repo_name": "repo.name", "event_type": "event_type"})
    latest = F.max_by(
        F.struct("repo_name", "event_id", "event_type", "event_time"),
        F.struct("event_time", event_number("event_id")),
    )
    return ev.groupBy("repo_id").agg(latest.alias("l"), F.count("*").alias("n_events")).select(
        "repo_id", "l.repo_name", "l.event_id", "l.event_type", "l.event_time", "n_events"
    )


def repo_first_last_seen(lines: DataFrame) -> DataFrame:
    """First and last event time of every repository, with events, actors and names seen."""
    ev = unique_events(lines, {"repo_id": "repo.id", "actor_id": "actor.id", "repo_name": "repo.name"})
    return ev.groupBy("repo_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("n_events"),
        F.countDistinct("actor_id").alias("n_actors"),
        F.countDistinct("repo_name").alias("n_names"),
    )


def push_commit_totals(lines: DataFrame) -> DataFrame:
    """Pushes and commits per repository and UTC day from push events."""
    ev = unique_events(
        lines,
        {
            "event_type": "event_type",
            "repo_id": "repo.id",
            "actor_id": "actor.id",
            "size": "payload.size",
            "distinct_size": "payload.distinct_size",
            "n_listed": F.coalesce(F.size("payload.commits"), F.lit(-1)),
        },
    ).where(F.col("event_type") == "PushEvent")
    return ev.groupBy("repo_id", "event_date").agg(
        F.count("*").alias("n_pushes"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_commits"),
        F.coalesce(F.sum("distinct_size"), F.lit(0)).cast("bigint").alias("n_distinct_commits"),
        F.sum(F.greatest(F.col("n_listed"), F.lit(0))).cast("bigint").alias("n_listed_commits"),
        F.countDistinct("actor_id").alias("n_pushers"),
    )


def pull_request_durations(lines: DataFrame) -> DataFrame:
    """Time from opening to the first closing of each pull request seen opened.

    The opening time is found first; the first closing not before it is then a join on the
    pull request key, so no pull request's events are gathered into one list.
    """
    ev = unique_events(
        lines,
        {"event_type": "event_type", "repo_id": "repo.id", "pr_number": "payload.number", "action": "payload.action"},
    ).where((F.col("event_type") == "PullRequestEvent") & F.col("pr_number").isNotNull())
    key = ["repo_id", "pr_number"]
    per_pr = ev.groupBy(*key).agg(
        F.min(F.when(F.col("action") == "opened", F.col("event_time"))).alias("opened_at"),
        F.count("*").alias("n_events"),
    ).where(F.col("opened_at").isNotNull())
    closes = ev.where(F.col("action") == "closed").select(*key, F.col("event_time").alias("closed_time"))
    first_close = (
        per_pr.select(*key, "opened_at")
        .join(closes, key)
        .where(F.col("closed_time") >= F.col("opened_at"))
        .groupBy(*key)
        .agg(F.min("closed_time").alias("closed_at"))
    )
    micros = F.expr("timestampdiff(MICROSECOND, opened_at, closed_at)")
    return per_pr.join(first_close, key, "left").select(
        *key, "opened_at", "closed_at", (micros / F.lit(3_600_000_000.0)).alias("hours_open"), "n_events"
    )


def event_type_pivot(lines: DataFrame) -> DataFrame:
    """One row per UTC day with one count column per known event type (0 when none)."""
    ev = unique_events(lines, {"event_type": "event_type"})
    pivoted = ev.groupBy("event_date").pivot("event_type", EVENT_TYPES).count()
    return pivoted.select(
        "event_date", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in EVENT_TYPES]
    )


def events_rollup_date_type(lines: DataFrame) -> DataFrame:
    """Event counts by day and type, with day subtotals and a grand total (a rollup)."""
    ev = unique_events(lines, {"event_type": "event_type", "actor_id": "actor.id"})
    rolled = ev.rollup("event_date", "event_type").agg(
        F.count("*").alias("n_events"),
        F.countDistinct("actor_id").alias("n_actors"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "type").when(F.col("_gid") == 1, "date").otherwise("total")
    return rolled.select(level.alias("level"), "event_date", "event_type", "n_events", "n_actors")


def actor_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per actor, sessions of activity separated by gaps over ``gap_seconds``."""
    ev = unique_events(lines, {"actor_id": "actor.id", "repo_id": "repo.id"})
    ev = assign_sessions(ev.where(F.col("actor_id").isNotNull()), "actor_id", "event_time", gap_seconds)
    return ev.groupBy("actor_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_events"),
        F.countDistinct("repo_id").alias("n_repos"),
    )


def repo_star_trend(lines: DataFrame, days: int = 7) -> DataFrame:
    """Daily stars per repository and the stars of the trailing ``days`` calendar days."""
    ev = unique_events(lines, {"event_type": "event_type", "repo_id": "repo.id"}).where(
        F.col("event_type") == "WatchEvent"
    )
    daily = ev.groupBy("repo_id", "event_date").agg(F.count("*").alias("n_stars"))
    day_no = F.unix_date("event_date")
    w = Window.partitionBy("repo_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("stars_7d", F.sum("n_stars").over(w))


def rolling_active_actors(lines: DataFrame, days: int = 7) -> DataFrame:
    """Distinct actors active on each day and over the trailing ``days`` calendar days.

    Each distinct (actor, day) is spread to the ``days`` windows it falls in, so the distinct
    count of every window is an ordinary distributed aggregate with no ordered scan. Windows of
    days without events (after the last event day) have no actor of their own and are dropped.
    """
    ev = unique_events(lines, {"actor_id": "actor.id"})
    active = ev.select("event_date", "actor_id").distinct()
    spread = active.select(
        F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", days - 1))).alias("event_date"),
        "actor_id",
        F.col("event_date").alias("_from"),
    )
    windows = spread.groupBy("event_date").agg(
        F.countDistinct(F.when(F.col("_from") == F.col("event_date"), F.col("actor_id"))).alias("active_1d"),
        F.countDistinct("actor_id").alias("active_7d"),
        F.count_if(F.col("_from") == F.col("event_date")).alias("_own"),
    )
    return windows.where(F.col("_own") > 0).drop("_own")


def actor_retention_cohorts(lines: DataFrame) -> DataFrame:
    """Actors first seen on a day (cohort) that are active again ``day_offset`` days later."""
    ev = unique_events(lines, {"actor_id": "actor.id"})
    active = ev.where(F.col("actor_id").isNotNull()).select("actor_id", "event_date").distinct()
    first = active.groupBy("actor_id").agg(F.min("event_date").alias("cohort_date"))
    return (
        active.join(first, "actor_id")
        .groupBy("cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("n_actors"))
        .select("cohort_date", F.col("day_offset").cast("int"), "n_actors")
    )


def new_repos_per_day(lines: DataFrame) -> DataFrame:
    """Repositories created and forked per UTC day."""
    ev = unique_events(
        lines,
        {
            "event_type": "event_type",
            "repo_id": "repo.id",
            "ref_type": "payload.ref_type",
            "forkee_id": "payload.forkee_id",
        },
    )
    created = F.when((F.col("event_type") == "CreateEvent") & (F.col("ref_type") == "repository"), F.col("repo_id"))
    forked = F.when(F.col("event_type") == "ForkEvent", F.col("forkee_id"))
    return ev.groupBy("event_date").agg(
        F.countDistinct(created).alias("n_created"), F.countDistinct(forked).alias("n_forked")
    )


def flatten_push_commits(lines: DataFrame) -> DataFrame:
    """One flat row per commit listed in a push event."""
    ev = unique_events(
        lines,
        {"event_type": "event_type", "repo_id": "repo.id", "push_id": "payload.push_id", "commits": "payload.commits"},
        timed=False,
    ).where(F.col("event_type") == "PushEvent")
    flat = ev.select("event_id", "repo_id", "push_id", F.posexplode("commits").alias("position", "c"))
    return flat.select(
        "event_id", "repo_id", "push_id", F.col("position").cast("int"),
        F.col("c.sha").alias("sha"), F.col("c.author_name").alias("author_name"),
        F.col("c.message").alias("message"), F.col("c.distinct").alias("is_distinct"),
    )


def commit_authors_per_repo(lines: DataFrame) -> DataFrame:
    """Listed commits per author name in each repository."""
    ev = unique_events(
        lines,
        {"event_type": "event_type", "repo_id": "repo.id", "commits": "payload.commits.sha",
         "authors": "payload.commits.author_name"},
        timed=False,
    ).where(F.col("event_type") == "PushEvent")
    flat = ev.select(
        "event_id", "repo_id", F.explode(F.arrays_zip("commits", "authors")).alias("c")
    ).select("event_id", "repo_id", F.col("c.commits").alias("sha"), F.col("c.authors").alias("author_name"))
    return flat.where(F.col("author_name").isNotNull()).groupBy("repo_id", "author_name").agg(
        F.count("*").alias("n_commits"),
        F.countDistinct("sha").alias("n_distinct_sha"),
        F.countDistinct("event_id").alias("n_pushes"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the Parquet tables as views) that states each report's result.
# Tests run these next to the Spark jobs and compare the rows.

# One row per event id with a valid ISO-8601 instant, its time in UTC.
TIMED_EVENTS_SQL = r"""
ev AS (
  SELECT DISTINCT ON (event_id)
         event_id, event_type, actor.id AS actor_id, actor.login AS login,
         repo.id AS repo_id, repo.name AS repo_name, payload,
         try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time,
         CAST(try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM activity_events
  WHERE event_id IS NOT NULL
    AND regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
    AND try_cast(created_at AS TIMESTAMPTZ) IS NOT NULL
  ORDER BY event_id, CAST(substr(source_file, 1, 10) AS DATE), CAST(regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-(\d{1,2})', 1) AS INTEGER), regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$', 1), source_file
)"""

# One row per event id, whatever its time.
ALL_EVENTS_SQL = r"""
ev AS (
  SELECT DISTINCT ON (event_id) event_id, event_type, repo.id AS repo_id, payload
  FROM activity_events WHERE event_id IS NOT NULL
  ORDER BY event_id, CAST(substr(source_file, 1, 10) AS DATE), CAST(regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-(\d{1,2})', 1) AS INTEGER), regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$', 1), source_file
)"""

EVENTS_PER_TYPE_PER_DAY_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT event_date, event_type, count(*)::BIGINT AS n_events, count(DISTINCT repo_id)::BIGINT AS n_repos
FROM ev GROUP BY ALL"""

HOURLY_EVENT_COUNTS_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT date_trunc('hour', event_time) AS event_hour, count(*)::BIGINT AS n_events,
       count(DISTINCT actor_id)::BIGINT AS n_actors
FROM ev GROUP BY ALL"""

DISTINCT_ACTORS_PER_DAY_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT event_date, count(DISTINCT actor_id)::BIGINT AS n_actors,
       count(DISTINCT CASE WHEN lower(login) LIKE '%[bot]' THEN actor_id END)::BIGINT AS n_bot_actors,
       count(*)::BIGINT AS n_events
FROM ev GROUP BY ALL"""

BOT_ACTIVITY_SHARE_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT event_date, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE lower(login) LIKE '%[bot]')::BIGINT AS n_bot_events,
       (count(*) FILTER (WHERE lower(login) LIKE '%[bot]'))::DOUBLE / count(*) AS bot_share
FROM ev GROUP BY ALL"""

TOP_REPOS_PER_DAY_SQL = f"""WITH {TIMED_EVENTS_SQL},
per AS (
  SELECT event_date, repo_id, count(*)::BIGINT AS n_events,
         arg_max({{'v': repo_name}}, (event_time, CAST(event_id AS DECIMAL(38,0)))).v AS repo_name
  FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n_events DESC, repo_id ASC NULLS LAST) AS rank FROM per)
SELECT event_date, rank::INTEGER AS rank, repo_id, repo_name, n_events FROM r WHERE rank <= 10"""

TOP_ACTORS_PER_REPO_SQL = f"""WITH {TIMED_EVENTS_SQL},
per AS (
  SELECT repo_id, actor_id, count(*)::BIGINT AS n_events,
         arg_max({{'v': login}}, (event_time, CAST(event_id AS DECIMAL(38,0)))).v AS actor_login
  FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY n_events DESC, actor_id ASC NULLS LAST) AS rank FROM per)
SELECT repo_id, rank::INTEGER AS rank, actor_id, actor_login, n_events FROM r WHERE rank <= 3"""

LATEST_EVENT_PER_REPO_SQL = f"""WITH {TIMED_EVENTS_SQL},
l AS (SELECT repo_id,
             arg_max({{'n': repo_name, 'e': event_id, 't': event_type, 'ts': event_time}},
                     (event_time, CAST(event_id AS DECIMAL(38,0)))) AS x,
             count(*)::BIGINT AS n_events
      FROM ev GROUP BY ALL)
SELECT repo_id, x.n AS repo_name, x.e AS event_id, x.t AS event_type, x.ts AS event_time, n_events FROM l"""

REPO_FIRST_LAST_SEEN_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT repo_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS n_events,
       count(DISTINCT actor_id)::BIGINT AS n_actors, count(DISTINCT repo_name)::BIGINT AS n_names
FROM ev GROUP BY ALL"""

PUSH_COMMIT_TOTALS_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT repo_id, event_date, count(*)::BIGINT AS n_pushes,
       coalesce(sum(payload.size), 0)::BIGINT AS n_commits,
       coalesce(sum(payload.distinct_size), 0)::BIGINT AS n_distinct_commits,
       coalesce(sum(coalesce(len(payload.commits), 0)), 0)::BIGINT AS n_listed_commits,
       count(DISTINCT actor_id)::BIGINT AS n_pushers
FROM ev WHERE event_type = 'PushEvent' GROUP BY ALL"""

PULL_REQUEST_DURATIONS_SQL = f"""WITH {TIMED_EVENTS_SQL},
pr AS (SELECT repo_id, payload.number AS pr_number, payload.action AS action, event_time
       FROM ev WHERE event_type = 'PullRequestEvent' AND payload.number IS NOT NULL),
o AS (SELECT repo_id, pr_number, min(event_time) FILTER (WHERE action = 'opened') AS opened_at,
             count(*)::BIGINT AS n_events FROM pr GROUP BY ALL),
c AS (SELECT o.repo_id, o.pr_number, o.opened_at, o.n_events,
             (SELECT min(p.event_time) FROM pr p WHERE p.repo_id = o.repo_id AND p.pr_number = o.pr_number
                AND p.action = 'closed' AND p.event_time >= o.opened_at) AS closed_at
      FROM o WHERE o.opened_at IS NOT NULL)
SELECT repo_id, pr_number, opened_at, closed_at,
       epoch_us(closed_at - opened_at) / 3600000000.0 AS hours_open, n_events
FROM c"""

EVENT_TYPE_PIVOT_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT event_date,
{", ".join(f"count(*) FILTER (WHERE event_type = '{t}')::BIGINT AS {t}" for t in EVENT_TYPES)}
FROM ev GROUP BY ALL"""

EVENTS_ROLLUP_DATE_TYPE_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT CASE grouping(event_date, event_type) WHEN 0 THEN 'type' WHEN 1 THEN 'date' ELSE 'total' END AS level,
       event_date, event_type, count(*)::BIGINT AS n_events, count(DISTINCT actor_id)::BIGINT AS n_actors
FROM ev GROUP BY ROLLUP (event_date, event_type)"""

ACTOR_SESSIONS_SQL = f"""WITH {TIMED_EVENTS_SQL},
g AS (SELECT actor_id, repo_id, event_time,
             CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS is_start
      FROM ev WHERE actor_id IS NOT NULL WINDOW w AS (PARTITION BY actor_id ORDER BY event_time)),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY actor_id ORDER BY event_time, is_start DESC
                                     ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS n_events, count(DISTINCT repo_id)::BIGINT AS n_repos
FROM s GROUP BY actor_id, sid"""

REPO_STAR_TREND_SQL = f"""WITH {TIMED_EVENTS_SQL},
d AS (SELECT repo_id, event_date, count(*)::BIGINT AS n_stars FROM ev WHERE event_type = 'WatchEvent' GROUP BY ALL)
SELECT a.repo_id, a.event_date, a.n_stars,
       (SELECT sum(b.n_stars) FROM d b WHERE b.repo_id IS NOT DISTINCT FROM a.repo_id
          AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date)::BIGINT AS stars_7d
FROM d a"""

ROLLING_ACTIVE_ACTORS_SQL = f"""WITH {TIMED_EVENTS_SQL},
days AS (SELECT DISTINCT event_date FROM ev)
SELECT d.event_date,
       (SELECT count(DISTINCT actor_id) FROM ev WHERE ev.event_date = d.event_date)::BIGINT AS active_1d,
       (SELECT count(DISTINCT actor_id) FROM ev
         WHERE ev.event_date BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date)::BIGINT AS active_7d
FROM days d"""

ACTOR_RETENTION_COHORTS_SQL = f"""WITH {TIMED_EVENTS_SQL},
a AS (SELECT DISTINCT actor_id, event_date FROM ev WHERE actor_id IS NOT NULL),
f AS (SELECT actor_id, min(event_date) AS cohort_date FROM a GROUP BY ALL)
SELECT f.cohort_date, (a.event_date - f.cohort_date)::INTEGER AS day_offset, count(*)::BIGINT AS n_actors
FROM a JOIN f USING (actor_id) GROUP BY ALL"""

NEW_REPOS_PER_DAY_SQL = f"""WITH {TIMED_EVENTS_SQL}
SELECT event_date,
       count(DISTINCT CASE WHEN event_type = 'CreateEvent' AND payload.ref_type = 'repository' THEN repo_id END)::BIGINT AS n_created,
       count(DISTINCT CASE WHEN event_type = 'ForkEvent' THEN payload.forkee_id END)::BIGINT AS n_forked
FROM ev GROUP BY ALL"""

FLATTEN_PUSH_COMMITS_SQL = f"""WITH {ALL_EVENTS_SQL},
u AS (SELECT event_id, repo_id, payload.push_id AS push_id,
             unnest(payload.commits) AS c, generate_subscripts(payload.commits, 1) - 1 AS position
      FROM ev WHERE event_type = 'PushEvent')
SELECT event_id, repo_id, push_id, position::INTEGER AS position, c.sha AS sha, c.author_name AS author_name,
       c.message AS message, c."distinct" AS is_distinct
FROM u"""

COMMIT_AUTHORS_PER_REPO_SQL = f"""WITH {ALL_EVENTS_SQL},
u AS (SELECT event_id, repo_id, unnest(payload.commits) AS c FROM ev WHERE event_type = 'PushEvent')
SELECT repo_id, c.author_name AS author_name, count(*)::BIGINT AS n_commits,
       count(DISTINCT c.sha)::BIGINT AS n_distinct_sha, count(DISTINCT event_id)::BIGINT AS n_pushes
FROM u WHERE c.author_name IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------------------------------------
# Landing-aware reports and sketches.


def dedup_events(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One clean row per event id, attributed to the first landed file holding it.

    Copies agree on every column but ``source_file``; the copy kept is the one whose file
    landed first (``listing.last_modified``, ties by smaller object key). Bad lines (no id)
    never appear. ``event_date`` (UTC, null for invalid times) is the partition column.
    """
    landed = listing.select(F.col("object_key").alias("source_file"), "last_modified")
    rows = lines.where(F.col("event_id").isNotNull()).join(landed, "source_file", "left")
    first = F.min_by(
        F.struct("event_type", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"),
                 "created_at", "source_file"),
        F.struct(F.coalesce("last_modified", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")), "source_file"),
    )
    return rows.groupBy("event_id").agg(first.alias("r")).select(
        "event_id", "r.event_type", "r.actor_id", "r.repo_id", "r.created_at", "r.source_file",
        F.to_date(event_time_utc("r.created_at")).alias("event_date"),
    )


def write_dedup_events(events: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Store de-duplicated events as Parquet partitioned by UTC event date.

    By default an existing ``target`` is an error; pass ``mode="overwrite"`` to replace it.
    """
    events.write.mode(mode).partitionBy("event_date").parquet(target)


def late_events(lines: DataFrame) -> DataFrame:
    """Events found in a file for a later UTC hour than their own (file day can differ from event day)."""
    ev = lines.where(F.col("event_id").isNotNull()).select(
        "event_id", "source_file", event_time_utc("created_at").alias("event_time")
    ).where(F.col("event_time").isNotNull()).dropDuplicates(["event_id", "source_file"])
    file_hour = F.timestamp_add("HOUR", name_hour("source_file"), name_day("source_file").cast("timestamp_ntz"))
    ev = ev.withColumn("file_hour", file_hour).withColumn("_event_hour", hour_start("event_time"))
    lag = F.expr("timestampdiff(HOUR, _event_hour, file_hour)")
    return ev.where(F.col("file_hour") > F.col("_event_hour")).select(
        "event_id", "source_file", "event_time", "file_hour", lag.cast("int").alias("lag_hours"),
        (F.to_date("file_hour") != F.to_date("_event_hour")).alias("crosses_day"),
    )


def approx_distinct_actors_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily active actors estimated with HyperLogLog++ (relative error ``rsd``) and exact events."""
    ev = unique_events(lines, {"actor_id": "actor.id"})
    return ev.groupBy("event_date").agg(
        F.approx_count_distinct("actor_id", rsd).alias("n_actors_est"), F.count("*").alias("n_events")
    )


def approx_push_size_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day, approximate median, 90th and 99th percentile of commits per push."""
    ev = unique_events(lines, {"event_type": "event_type", "size": "payload.size"})
    ev = ev.where((F.col("event_type") == "PushEvent") & F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy("event_date").agg(F.count("*").alias("n_pushes"), q.alias("q")).select(
        "event_date", "n_pushes",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def heavy_hitter_repos(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Repositories with at least ``share`` of all events, with their event counts.

    Counts are exact: per-repository partial counts are combined map-side, so a dominant
    repository costs one row per task. The total is a single scalar.
    """
    ev = unique_events(lines, {"repo_id": "repo.id"})
    counts = ev.groupBy("repo_id").agg(F.count("*").alias("est_events"))
    total = counts.agg(F.sum("est_events")).first()[0] or 0
    return counts.where(F.col("est_events") >= F.lit(share * total))

LATE_EVENTS_SQL = rf"""
WITH e AS (
  SELECT DISTINCT event_id, source_file,
         try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time,
         CAST(substr(source_file, 1, 10) AS TIMESTAMP)
           + INTERVAL 1 HOUR * CAST(regexp_extract(source_file, '^\d{{4}}-\d{{2}}-\d{{2}}-(\d{{1,2}})', 1) AS INTEGER) AS file_hour
  FROM activity_events
  WHERE event_id IS NOT NULL
    AND regexp_matches(created_at, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$'))
SELECT event_id, source_file, event_time, file_hour,
       (epoch(file_hour - date_trunc('hour', event_time)) / 3600)::INTEGER AS lag_hours,
       CAST(file_hour AS DATE) <> CAST(date_trunc('hour', event_time) AS DATE) AS crosses_day
FROM e WHERE event_time IS NOT NULL AND file_hour > date_trunc('hour', event_time)"""

HEAVY_HITTER_REPOS_SQL = f"""WITH {TIMED_EVENTS_SQL},
c AS (SELECT repo_id, count(*)::BIGINT AS est_events FROM ev GROUP BY ALL)
SELECT repo_id, est_events FROM c WHERE est_events >= 0.01 * (SELECT sum(est_events) FROM c)"""

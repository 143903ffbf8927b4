"""Loading landed activity files into the Parquet raw zone.

A day is selected by file name (``<day>-*``), every line becomes one raw-zone row, and rows
are partitioned by the calendar date written at the start of ``created_at`` (``year``,
``month``, ``dayofmonth``). Lines whose date is missing or invalid, and lines that are not
valid JSON, land in the null partition (``__HIVE_DEFAULT_PARTITION__``), so nothing is lost.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakebatch.functions.text import is_json_object
from lakebatch.functions.time import calendar_columns, date_as_written
from lakebatch.sources.activity_schema import activity_line_schema
from lakebatch.sinks.files import spread_by_partition, write_partitioned
from lakebatch.sources.landing import (
    CORRUPT_COLUMN,
    OBJECT_NAME_PATTERN,
    file_listing,
    landed_schema,
    name_day,
    name_hour,
    paths_for,
    read_landing,
    schema_rows,
)
from lakebatch.tables import existing_table


# Most days whose files a run reads on their own; a longer run would need too large a plan.
MAX_DAY_SCANS = 200


@dataclasses.dataclass(frozen=True)
class IngestConfig:
    """Settings of an ingest job.

    ``src_dir``: landing folder. ``tgt_dir``: raw zone. ``src_format``/``tgt_format``: file
    formats. ``day_column``: name of the day-of-month partition column. ``max_files``: most
    files a run adds to one partition. ``schema``: the schema to parse with, exactly. By default
    it is found in an extra pass over the files of the run, so that no landed field is lost:
    fields of ``declared`` keep their declared types, all others are added (see ``landed_schema``).
    ``date_index``: folder of a table that says which dates each landed file holds; reloads use it to open
    only the files that they need (see ``landed_dates``).
    """

    src_dir: str
    tgt_dir: str
    src_format: str = "json"
    tgt_format: str = "parquet"
    day_column: str = "dayofmonth"
    max_files: int = 16
    schema: StructType | str | None = None
    declared: StructType | None = dataclasses.field(default_factory=activity_line_schema)
    read_options: tuple[tuple[str, str], ...] = ()
    date_index: str | None = None

    def __post_init__(self) -> None:
        for name in ("src_dir", "tgt_dir", "src_format", "tgt_format", "day_column"):
            value = getattr(self, name)
            if value is None or not str(value).strip():
                raise ValueError(f"ingest setting {name} is empty")

    @property
    def partition_cols(self) -> tuple[str, str, str]:
        return ("year", "month", self.day_column)


class DayNotReady(RuntimeError):
    """Raised when a gated ingest finds a day incomplete. ``report`` holds the readiness row."""

    def __init__(self, message: str, report: dict):
        super().__init__(message)
        self.report = report


def with_calendar(df: DataFrame, time_column: str = "created_at", day_column: str = "dayofmonth") -> DataFrame:
    """Keep every column and add ``year``, ``month`` and the day-of-month from ``time_column``.

    The date is the one written at the start of the text, whatever the zone offset or session
    time zone; invalid or missing dates give nulls. Same-named columns are replaced.
    """
    if time_column not in df.columns:
        date = F.lit(None).cast("date")
    else:
        date = date_as_written(F.col(time_column).cast("string"))
    return df.withColumns(calendar_columns(date, day_column))


def parse_schema(spark: SparkSession, cfg: IngestConfig, paths: list[str]) -> StructType | str | None:
    """The schema that a run parses the JSON files at ``paths`` with (None: as Spark infers it)."""
    if cfg.schema is not None or cfg.declared is None:
        return cfg.schema
    return landed_schema(spark, paths, cfg.declared, **dict(cfg.read_options))


def read_days(spark: SparkSession, cfg: IngestConfig, days: list[str]) -> DataFrame:
    """Landed lines of the given days (or other name prefixes), with calendar columns."""
    if not days:
        raise ValueError("no day given")
    return read_paths(spark, cfg, paths_for(cfg.src_dir, days))


def read_paths(spark: SparkSession, cfg: IngestConfig, paths: list[str]) -> DataFrame:
    """Landed lines of the files at ``paths``, with calendar columns."""
    if cfg.src_format == "json":
        df = read_landing(spark, paths, parse_schema(spark, cfg, paths), **dict(cfg.read_options))
    else:
        reader = spark.read.format(cfg.src_format).options(**dict(cfg.read_options))
        if cfg.schema is not None:
            reader = reader.schema(cfg.schema)
        df = reader.load(paths)
    return with_calendar(df, day_column=cfg.day_column)


def named_days(df: DataFrame) -> list[dt.date]:
    """The days in the names of the files that ``df`` reads, ascending."""
    names = (re.match(OBJECT_NAME_PATTERN, path.rsplit("/", 1)[-1]) for path in df.inputFiles())
    found = set()
    for day in {name[1] for name in names if name}:
        try:
            found.add(dt.date.fromisoformat(day))
        except ValueError:  # no date of the calendar
            continue
    return sorted(found)


def lay_out_days(df: DataFrame, cfg: IngestConfig, days: list[dt.date]) -> DataFrame:
    """Landed lines so that each partition is written by at most ``max_files`` tasks, with little shuffled.

    Nearly all events land in a file named by their own day. For each of ``days``, a few tasks read the day's
    files and keep those events, which need no shuffle. Only the other lines (events of another day, lines
    without a date) are shuffled; for them the files are read a second time. All lines are shuffled if there
    are more than ``MAX_DAY_SCANS`` days or if a partition may have only one file.
    """
    if not days or len(days) > MAX_DAY_SCANS or cfg.max_files < 2:
        return spread_by_partition(df, cfg.partition_cols, cfg.max_files)
    strays = max(1, cfg.max_files // 4)
    named, date = name_day(F.col("_metadata.file_name")), F.make_date(*cfg.partition_cols)
    own = [df.where((named == F.lit(day)) & (date == F.lit(day))).coalesce(cfg.max_files - strays) for day in days]
    at_home = F.coalesce((named == date) & date.isin([F.lit(day) for day in days]), F.lit(False))
    return functools.reduce(DataFrame.union, own, spread_by_partition(df.where(~at_home), cfg.partition_cols, strays))


def ingest(spark: SparkSession, cfg: IngestConfig, days: list[str], *, spread: bool = True) -> int:
    """Append the lines of ``days`` to the raw zone in one job; return the rows written.

    All files are parsed in parallel, and each partition receives at most ``max_files`` files (see
    ``lay_out_days``). ``spread=False`` reads the files once and writes with at most ``max_files``
    tasks instead, which suits a run over a few small files.
    """
    df = read_days(spark, cfg, days)
    if spread:
        df = lay_out_days(df, cfg, named_days(df))
    return write_partitioned(df, cfg.tgt_dir, cfg.tgt_format, "append", cfg.partition_cols, cfg.max_files,
                             spread=None if spread else False)


def landed_dates(spark: SparkSession, cfg: IngestConfig) -> DataFrame:
    """(``file_name``, ``event_date``) of all landed files, from the index at ``cfg.date_index``.

    Files that landed or changed since the index was last used are read once, for ``created_at`` alone, and
    added. Call it after each load to spread that work. A file without dated rows has one row with a null
    date. Two runs that add the same file at once only repeat its rows.
    """
    landed = file_listing(spark, cfg.src_dir).select("file_name", "modified")
    known = existing_table(spark, cfg.date_index)
    new = landed if known is None else landed.join(known, ["file_name", "modified"], "left_anti")
    new = {row.file_name: row.modified for row in new.collect()}
    if new:
        paths = [f"{cfg.src_dir.rstrip('/')}/{name}" for name in sorted(new)]
        reader = spark.read.format(cfg.src_format).options(**dict(cfg.read_options)).schema("created_at string")
        found = reader.load(paths).select(F.col("_metadata.file_name").alias("file_name"), date_as_written("created_at").alias("event_date"))
        listed = spark.createDataFrame(sorted(new.items()), "file_name string, modified timestamp")
        listed.join(found.distinct(), "file_name", "left").write.mode("append").parquet(cfg.date_index)
    return spark.read.parquet(cfg.date_index).join(landed, ["file_name", "modified"], "left_semi").select("file_name", "event_date")


def reload_days(spark: SparkSession, cfg: IngestConfig, days: list[str], available: list[str] | None = None) -> int:
    """Reload ``days`` without duplicating them: only their partitions are replaced.

    Files are named by landing hour, but rows are partitioned by event date, and an event can land any time
    after it happened. With ``cfg.date_index`` only the files that hold rows of ``days`` are opened, besides
    those that the index does not know yet. Without it all files from the day before the first of ``days``
    (dates are written in the event's own zone) to the last landed one are read; reload several days in one
    call then. ``available`` lists the days with files; by default the landing folder is listed.
    """
    wanted = sorted({dt.date.fromisoformat(d) for d in days})
    if not wanted:
        raise ValueError("no day given")
    if cfg.date_index:
        dates = landed_dates(spark, cfg)
        files = dates.where(F.col("event_date").isin([F.lit(w) for w in wanted])).select("file_name").distinct().collect()
        if not files:
            return 0
        df = read_paths(spark, cfg, sorted(f"{cfg.src_dir.rstrip('/')}/{f.file_name}" for f in files))
    else:
        if available is None:
            files = file_listing(spark, cfg.src_dir)
            available = landing_days(files.select(F.col("file_name").alias("object_key")))
        first = (wanted[0] - dt.timedelta(days=1)).isoformat()
        df = read_days(spark, cfg, sorted(d for d in set(available) if d >= first))
    keep = F.make_date("year", "month", cfg.day_column).isin([F.lit(w) for w in wanted])
    return write_partitioned(lay_out_days(df.where(keep), cfg, wanted), cfg.tgt_dir, cfg.tgt_format, "overwrite",
                             cfg.partition_cols, cfg.max_files, spread=None, dynamic_overwrite=True)


def readiness(listing: DataFrame, days: list[str], expected: int = 24) -> DataFrame:
    """Whether each requested day's landing objects are complete.

    ``listing`` has ``object_key`` and ``size_bytes``. A day counts the objects whose key begins
    with the day and a hyphen (zero-byte ones included) and the distinct hour numbers in them.
    It is ready when it has exactly ``expected`` objects; a day without objects is not ready.
    """
    spark = listing.sparkSession
    requested = spark.createDataFrame([(d,) for d in days], "day string").select(
        F.col("day").cast("date").alias("day")
    )
    key_day = F.substring("object_key", 1, 10)
    keyed = listing.where(F.substring("object_key", 11, 1) == "-").select(
        key_day.try_cast("date").alias("day"),
        key_day.alias("_text"),
        "object_key",
        "size_bytes",
    ).where(F.col("_text") == F.date_format("day", "yyyy-MM-dd"))
    hour = F.regexp_extract("object_key", r"^.{11}(\d+)", 1)
    per_day = keyed.groupBy("day").agg(
        F.count("*").alias("n_objects"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.countDistinct(F.when(hour != "", hour.try_cast("int"))).alias("n_hours"),
    )
    out = requested.join(per_day, "day", "left").select(
        "day",
        F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
        F.coalesce("n_empty", F.lit(0)).cast("bigint").alias("n_empty"),
        F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"),
    )
    return out.withColumn("ready_to_process", F.col("n_objects") == expected)


def ingest_gated(spark: SparkSession, cfg: IngestConfig, day: str, listing: DataFrame,
                 expected: int = 24) -> dict:
    """Load ``day`` only when its landing objects are complete.

    Readiness is decided from the object listing before any data is read. When the day is not
    ready nothing is read or written and :class:`DayNotReady` is raised, carrying the report.
    Returns ``{"day", "n_objects", "ready_to_process", "rows_written"}``.
    """
    row = readiness(listing, [day], expected).first()
    report = {"day": row.day, "n_objects": row.n_objects, "ready_to_process": row.ready_to_process,
              "rows_written": 0}
    if not row.ready_to_process:
        raise DayNotReady(f"{day} has {row.n_objects} landing objects, expected {expected}", report)
    report["rows_written"] = ingest(spark, cfg, [day])
    return report


def ingest_report(reports: list[dict], spark: SparkSession) -> DataFrame:
    """Gated-ingest reports as a DataFrame."""
    return spark.createDataFrame(
        [(r["day"], r["n_objects"], r["ready_to_process"], r["rows_written"]) for r in reports],
        "day date, n_objects bigint, ready_to_process boolean, rows_written bigint",
    )


def count_by_event_date(lines: DataFrame, time_column: str = "created_at") -> DataFrame:
    """Landed lines per date written at the start of ``time_column`` (null for bad dates and lines).

    The date column keeps the name ``time_column``.
    """
    date = date_as_written(F.col(time_column))
    if CORRUPT_COLUMN in lines.columns:
        date = F.when(F.col(CORRUPT_COLUMN).isNull(), date)
    return lines.groupBy(date.alias(time_column)).count()


def count_by_partition(raw: DataFrame, partition_cols: tuple[str, ...] = ("year", "month", "dayofmonth")) -> DataFrame:
    """Raw-zone rows per calendar partition (the null partition as nulls)."""
    return raw.groupBy(*partition_cols).count()


def partition_inventory(raw: DataFrame, partition_cols: tuple[str, ...] = ("year", "month", "dayofmonth")) -> DataFrame:
    """Rows and data files holding rows, per raw-zone partition."""
    return raw.groupBy(*partition_cols).agg(
        F.countDistinct("_metadata.file_path").alias("n_files"), F.count("*").alias("n_rows")
    ).select(*[F.col(c).cast("int") for c in partition_cols], "n_files", "n_rows")


def reconcile(source_lines: DataFrame, raw: DataFrame, time_column: str = "created_at",
              partition_cols: tuple[str, ...] = ("year", "month", "dayofmonth")) -> DataFrame:
    """Per-day landed lines against raw-zone rows, to catch missing or doubled loads.

    Both sides are read in full; the null date (bad or missing times) is reconciled like any
    other day. A side without the day counts 0.
    """
    src = count_by_event_date(source_lines, time_column).select(
        F.col(time_column).alias("day"), F.col("count").alias("src_rows")
    )
    y, m, d = partition_cols
    tgt = raw.groupBy(F.make_date(y, m, d).alias("day")).agg(F.count("*").alias("tgt_rows"))
    joined = src.join(tgt, src.day.eqNullSafe(tgt.day), "full_outer").select(
        F.coalesce(src.day, tgt.day).alias("day"),
        F.coalesce("src_rows", F.lit(0)).alias("src_rows"),
        F.coalesce("tgt_rows", F.lit(0)).alias("tgt_rows"),
    )
    diff = F.col("src_rows") - F.col("tgt_rows")
    return joined.withColumn("diff", diff).withColumn("matches", diff == 0)


def landing_days(listing: DataFrame) -> list[str]:
    """Distinct days named by landed objects, ascending (a small list: one entry per day)."""
    days = listing.select(name_day("object_key").alias("d")).where(F.col("d").isNotNull()).distinct()
    return sorted(r.d.isoformat() for r in days.collect())


def arrival_delays(listing: DataFrame, late_minutes: float = 15.0) -> DataFrame:
    """How long after its hour each landing object arrived."""
    hour_end = F.timestamp_add("HOUR", name_hour("object_key") + 1, name_day("object_key").cast("timestamp_ntz"))
    micros = F.expr("timestampdiff(MICROSECOND, hour_end, last_modified)")
    out = listing.select("object_key", "last_modified", hour_end.alias("hour_end")).where(
        F.col("hour_end").isNotNull()
    )
    retry = F.regexp_extract("object_key", r"^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$", 1) != ""
    return out.select(
        "object_key", "hour_end", (micros / F.lit(60_000_000.0)).alias("delay_minutes"),
        retry.alias("is_retry"),
    ).withColumn("is_late", F.col("delay_minutes") > late_minutes)


def missing_hours(listing: DataFrame, days: list[str]) -> DataFrame:
    """Per requested day: hours 0-23 without a non-empty object, and hours landed more than once."""
    spark = listing.sparkSession
    requested = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("day"))
    hour = F.regexp_extract("object_key", r"^\d{4}-\d{2}-\d{2}-(\d+)", 1)
    objs = listing.select(
        F.substring("object_key", 1, 10).try_cast("date").alias("day"),
        F.when(hour != "", hour.try_cast("int")).alias("hour"),
        "size_bytes",
    ).where(F.col("hour").isNotNull() & F.col("day").isNotNull())
    per_hour = objs.groupBy("day", "hour").agg(
        F.count("*").alias("n"), F.count_if(F.col("size_bytes") > 0).alias("usable")
    )
    grid = requested.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    cells = grid.join(per_hour, ["day", "hour"], "left")
    per_day = cells.groupBy("day").agg(
        F.array_sort(F.collect_list(F.when(F.coalesce("usable", F.lit(0)) == 0, F.col("hour")))).alias("missing_hours"),
        F.array_sort(F.collect_list(F.when(F.col("n") >= 2, F.col("hour")))).alias("repeated_hours"),
    )
    return per_day.select("day", F.col("missing_hours").cast("array<int>"), F.col("repeated_hours").cast("array<int>"))


def split_lines(spark: SparkSession, cfg: IngestConfig, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """The landed lines as raw-zone rows, and those that are not one whole JSON object.

    Both have ``landed_file``, the name of the file a line came from. Where a value of a valid object does
    not fit the field's declared type, the field is null and the column ``unfitting_line`` keeps the line.
    """
    schema = parse_schema(spark, cfg, paths) or read_landing(spark, paths, **dict(cfg.read_options)).schema
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if CORRUPT_COLUMN not in schema.names:
        schema = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType())])
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("landed_file"))
    options = {**dict(cfg.read_options), "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    good = lines.where(is_json_object("value")).select(F.from_json("value", schema, options).alias("line"), "landed_file")
    good = good.select("line.*", "landed_file").withColumnRenamed(CORRUPT_COLUMN, "unfitting_line")
    bad = lines.where(~is_json_object("value")).select("landed_file", F.col("value").alias("bad_line"))
    return with_calendar(good, day_column=cfg.day_column), bad


def write_quarantine(bad: DataFrame, quarantine_dir: str) -> int:
    """Append (file_name, bad_line) rows to the quarantine folder as JSON lines; return how many."""
    observation = Observation("quarantined")
    rows = bad.select(F.col("landed_file").alias("file_name"), "bad_line")
    rows.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").json(quarantine_dir)
    return int(observation.get.get("rows", 0))


def ingest_with_quarantine(spark: SparkSession, cfg: IngestConfig, days: list[str], quarantine_dir: str) -> tuple[int, int]:
    """Load ``days``, sending lines that are not one JSON object to ``quarantine_dir`` instead.

    Blank lines, objects that are cut off and lines with more than one object are quarantined whole. Each
    of the two writes reads the files once. Returns the rows loaded and quarantined, which add up to the
    lines landed.
    """
    good, bad = split_lines(spark, cfg, paths_for(cfg.src_dir, days))
    quarantined = write_quarantine(bad, quarantine_dir)
    loaded = write_partitioned(good, cfg.tgt_dir, cfg.tgt_format, "append", cfg.partition_cols, cfg.max_files, spread=True)
    return loaded, quarantined


def schema_presence(merged: StructType, day_schemas: dict[str, StructType]) -> list[tuple[str, str, int]]:
    """(path, type, days carrying it) for every field path of ``merged``."""
    per_day = {day: {p for p, _, _ in schema_rows(s)} for day, s in day_schemas.items()}
    return [(p, t, sum(p in paths for paths in per_day.values())) for p, t, _ in schema_rows(merged)]


def load_days_separately(spark: SparkSession, cfg: IngestConfig, days: list[str]) -> dict[str, StructType]:
    """Load each day with its own job and its own inferred schema; return each day's schema.

    Fields that are null in every line of a day are dropped from that day's inference, so a day
    without, say, fork events does not claim a string-typed fork field that clashes with others.
    """
    options = dict(cfg.read_options)
    options.setdefault("dropFieldIfAllNull", "true")
    day_cfg = dataclasses.replace(cfg, schema=None, declared=None, read_options=tuple(options.items()))
    schemas = {}
    for day in days:
        df = read_days(spark, day_cfg, [day])
        schemas[day] = df.drop(*cfg.partition_cols).schema
        write_partitioned(df, cfg.tgt_dir, cfg.tgt_format, "append", cfg.partition_cols, cfg.max_files)
    return schemas


def merged_schema_report(spark: SparkSession, raw_dir: str, day_schemas: dict[str, StructType],
                         partition_cols: tuple[str, ...] = ("year", "month", "dayofmonth")) -> DataFrame:
    """Read the raw zone with schemas merged; report each field path and how many days carry it."""
    merged = spark.read.option("mergeSchema", "true").parquet(raw_dir).schema
    rows = schema_presence(merged, day_schemas)
    n = len(day_schemas)
    rows = [(p, t, n if p in partition_cols else k) for p, t, k in rows]
    return spark.createDataFrame(rows, "path string, type string, n_days bigint")

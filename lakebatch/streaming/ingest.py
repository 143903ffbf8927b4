"""Incremental ingest: each run loads only the landing files that arrived since the last run."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from lakebatch.plans.ingest import with_calendar
from lakebatch.sources.activity_schema import activity_line_schema
from lakebatch.sources.landing import CORRUPT_COLUMN


def undeclared_fields(line: str | Column, schema: StructType, path: str = "") -> Column:
    """The fields of a JSON object that ``schema`` does not name: an array of (path, value as text).

    Nested objects are searched too. A list whose objects hold an undeclared field is kept whole.
    """
    values = F.from_json(line, "map<string,string>")

    def others(fields: Column, known: StructType) -> Column:
        return F.filter(F.map_entries(fields), lambda e: ~e["key"].isin(known.names))

    found = [F.transform(others(values, schema), lambda e: F.struct(F.concat(F.lit(path), e["key"]).alias("path"), e["value"].alias("value")))]
    for field in schema.fields:
        value = values[field.name]
        if isinstance(field.dataType, StructType):
            found.append(undeclared_fields(value, field.dataType, f"{path}{field.name}."))
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            known = field.dataType.elementType
            more = F.exists(F.from_json(value, "array<map<string,string>>"), lambda item: F.size(others(item, known)) > 0)
            found.append(F.when(more, F.array(F.struct(F.lit(path + field.name).alias("path"), value.alias("value")))))
    return F.flatten(F.filter(F.array(*found), lambda part: part.isNotNull()))


def ingest_incremental(spark: SparkSession, src_dir: str, tgt_dir: str, checkpoint_dir: str,
                       schema: StructType | None = None, day_column: str = "dayofmonth",
                       max_files: int = 24, available_now: bool = True) -> StreamingQuery:
    """Append newly landed files to a partitioned Parquet raw zone, exactly once.

    The file stream remembers which files it has read (in ``checkpoint_dir``), so a rerun adds
    nothing and a new file is loaded once. A stream needs its schema beforehand; fields that it does
    not name are kept in the column ``undeclared`` as (path, value) pairs. The target is written by the streaming sink with its own commit log, so it should
    not also receive batch appends.
    """
    schema = schema or activity_line_schema()
    lines = spark.readStream.option("maxFilesPerTrigger", max_files).text(src_dir).where(F.trim("value") != "")
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    lines = lines.select(parsed.alias("line"), undeclared_fields("value", schema).alias("undeclared"))
    lines = lines.select("line.*", "undeclared")
    rows = with_calendar(lines, day_column=day_column)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", tgt_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("year", "month", day_column)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()

"""Loading feeds whose fields come, go and change type, and reporting what they hold.

Each line becomes one value of type VARIANT in the column ``event``, so nothing has to be declared and no
value is lost or converted when a field turns from a number into text or an object. Read fields with
``event:payload.size::bigint`` in SQL or ``variant_get``.
"""

from __future__ import annotations

import collections
import decimal
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantVal

from lakebatch.functions.text import is_json_object
from lakebatch.functions.time import calendar_columns, date_as_written
from lakebatch.plans.ingest import write_quarantine
from lakebatch.sinks.files import write_partitioned

WHOLE, FRACTION, BOOLEAN, TEXT = 1, 2, 4, 8


def load_feed(spark: SparkSession, src_dir: str, tgt_dir: str, quarantine_dir: str, day_column: str = "dayofmonth",
              max_files: int = 16) -> tuple[int, int]:
    """Append all lines of the files in ``src_dir`` to the raw zone; return the rows loaded and quarantined.

    Rows are partitioned by the date that begins ``created_at``, or null. Lines that are not one whole JSON
    object are quarantined, and so are objects that name a field twice, as only one of its values could be
    kept. Both numbers add up to the lines landed.
    """
    lines = spark.read.text(src_dir).select("value", F.col("_metadata.file_name").alias("landed_file"), F.try_parse_json("value").alias("event"))
    whole = is_json_object("value") & F.col("event").isNotNull()
    quarantined = write_quarantine(lines.where(~whole).select("landed_file", F.col("value").alias("bad_line")), quarantine_dir)
    date = date_as_written(F.try_variant_get("event", "$.created_at", "string"))
    rows = lines.where(whole).select("event", "landed_file").withColumns(calendar_columns(date, day_column))
    return write_partitioned(rows, tgt_dir, partition_cols=("year", "month", day_column), max_files=max_files, spread=True), quarantined


def _values(value: object, path: str, found: dict[str, int]) -> None:
    """Add the kind of every single value below ``value`` to its path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            _values(inner, f"{path}.{name}" if path else name, found)
    elif isinstance(value, list):
        for inner in value:
            _values(inner, f"{path}.element", found)
    elif isinstance(value, bool):
        found[path] |= BOOLEAN
    elif isinstance(value, (int, float, decimal.Decimal)):
        whole = isinstance(value, int) or isinstance(value, decimal.Decimal) and value.as_tuple().exponent == 0
        found[path] |= WHOLE if whole else FRACTION
    elif value is not None:
        found[path] |= TEXT


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each path and day: rows with a value there, and the kinds of values."""
    rows, kinds = collections.Counter(), collections.defaultdict(int)
    for batch in batches:
        for event, day in zip(batch.column("event").to_pylist(), batch.column("day").to_pylist()):
            found = collections.defaultdict(int)
            _values(VariantVal(event["value"], event["metadata"]).toPython(), "", found)
            for path, kind in found.items():
                rows[path, day] += 1
                kinds[path, day] |= kind
    yield pa.RecordBatch.from_arrays([
        pa.array([path for path, _ in rows], pa.string()), pa.array([day for _, day in rows], pa.date32()),
        pa.array(rows.values(), pa.int64()), pa.array([kinds[key] for key in rows], pa.int32()),
    ], ["path", "day", "n", "kinds"])


def field_report(spark: SparkSession, raw_dir: str, day_column: str = "dayofmonth") -> DataFrame:
    """Every field that holds text, a number or a boolean on any row of the zone.

    Returns (``path`` with dots between names and ``element`` for the members of lists, ``type``: bigint,
    double, boolean, or string for text and mixed kinds, ``n_rows`` with such a value, ``first_day`` and
    ``last_day`` among them by partition).
    """
    rows = spark.read.parquet(raw_dir).select("event", F.make_date("year", "month", day_column).alias("day"))
    fields = rows.mapInArrow(_fields, "path string, day date, n long, kinds int").groupBy("path").agg(
        F.bit_or("kinds").alias("kinds"), F.sum("n").alias("n_rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    kind = F.when(F.col("kinds") == WHOLE, "bigint").when(F.col("kinds") <= WHOLE + FRACTION, "double").when(F.col("kinds") == BOOLEAN, "boolean")
    return fields.select("path", kind.otherwise("string").alias("type"), "n_rows", "first_day", "last_day")

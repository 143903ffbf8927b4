"""The landing folder: hourly gzipped JSON-lines files named ``YYYY-MM-DD-H.json.gz``.

The hour is 0-23 and not zero-padded; a re-fetched copy adds a suffix such as ``-r1``.
Work is selected by file name (a day or month prefix), never by scanning everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

# Day and hour at the start of a landed object's name: "2024-02-27-15-r1.json.gz" -> 2024-02-27, 15.
OBJECT_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})(?:\D|$)"

CORRUPT_COLUMN = "_corrupt_record"


def prefix_glob(prefix: str) -> str:
    """Glob for the files of a name prefix: a day (``2024-02-27``) or a month (``2024-02``)."""
    if not prefix or not prefix.strip():
        raise ValueError("file name prefix is empty")
    return f"{prefix}-*"


def paths_for(src_dir: str, prefixes: list[str]) -> list[str]:
    """One glob path per prefix under ``src_dir``."""
    return [f"{src_dir.rstrip('/')}/{prefix_glob(p)}" for p in prefixes]


def from_files(spark: SparkSession, src_dir: str, file_pattern: str, file_format: str = "json",
               schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read every file of ``src_dir`` matching ``file_pattern`` in ``file_format``.

    Without a schema it is inferred (one extra pass over the data). A pattern matching no file
    is an error.
    """
    reader = spark.read.format(file_format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{src_dir.rstrip('/')}/{file_pattern}")


def read_landing(spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None,
                 **options: str) -> DataFrame:
    """Read landed JSON lines. Lines that are not valid JSON are kept in ``_corrupt_record``."""
    reader = spark.read.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN, **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def merge_schemas(declared: StructType, found: StructType) -> StructType:
    """The fields of both; where both have one, the declared type stays and nested fields are merged.

    Other fields are of type VARIANT. Names are compared as Spark compares column names, without regard
    to case.
    """
    def merge(a, b):
        if isinstance(a, StructType) and isinstance(b, StructType):
            return merge_schemas(a, b)
        if isinstance(a, ArrayType) and isinstance(b, ArrayType):
            return ArrayType(merge(a.elementType, b.elementType), True)
        return a

    others = {f.name.lower(): f for f in reversed(found.fields)}
    fields = []
    for f in declared.fields:
        other = others.pop(f.name.lower(), None)
        fields.append(StructField(f.name, merge(f.dataType, other.dataType) if other else f.dataType, True))
    return StructType(fields + [StructField(f.name, VariantType()) for f in found.fields if others.get(f.name.lower()) is f])


def landed_schema(spark: SparkSession, paths: str | list[str], declared: StructType, **options: str) -> StructType:
    """``declared`` and every other field that the landed JSON files hold, from one pass over them.

    Undeclared fields are of type VARIANT, which holds values of any kind, so that a field has the same
    type in each load even if the feed changes what it sends.
    """
    options = {**options, "primitivesAsString": "true", "dropFieldIfAllNull": "true"}
    return merge_schemas(declared, read_landing(spark, paths, **options).schema)


def name_day(name: str | Column) -> Column:
    """The date at the start of an object name, or null."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(c, OBJECT_NAME_PATTERN, 1).try_cast("date")


def name_hour(name: str | Column) -> Column:
    """The hour (0-23) after the date in an object name, or null."""
    c = F.col(name) if isinstance(name, str) else name
    hour = F.regexp_extract(c, OBJECT_NAME_PATTERN, 2).try_cast("int")
    return F.when(hour <= 23, hour)


def name_suffix(name: str | Column) -> Column:
    """Text between the hour and ``.json.gz`` in an object name: empty for an original, ``-r1`` for a re-fetch."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(c, r"^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$", 1)


def landing_rank(name: str | Column) -> Column:
    """Orders object names by landing slot: day, hour, then originals before re-fetches, then name."""
    c = F.col(name) if isinstance(name, str) else name
    return F.struct(name_day(c), name_hour(c), name_suffix(c), c)


def file_listing(spark: SparkSession, src_dir: str, pattern: str = "*") -> DataFrame:
    """(file_name, bytes, modified) of every file in the folder; file contents are not read."""
    listing = spark.read.format("binaryFile").load(f"{src_dir.rstrip('/')}/{pattern}")
    return listing.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
    )


def line_counts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, n_lines): text lines per file, unparseable and repeated lines included."""
    text = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"))
    return text.groupBy("file_name").agg(F.count("*").alias("n_lines"))


def landing_inventory(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per landed file: name, day and hour from the name, size and line count."""
    listing = file_listing(spark, src_dir)
    lines = line_counts(spark, src_dir)
    return listing.join(lines, "file_name", "left").select(
        "file_name", name_day("file_name").alias("day"), name_hour("file_name").alias("hour"),
        "bytes", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def schema_rows(schema: StructType) -> list[tuple[str, str, bool]]:
    """(path, type, nullable) per field: struct children as ``a.b``, array elements as ``a.element.b``."""
    rows: list[tuple[str, str, bool]] = []

    def walk(prefix: str, dtype, nullable: bool) -> None:
        rows.append((prefix, dtype.typeName() if isinstance(dtype, (StructType, ArrayType)) else dtype.simpleString(), nullable))
        inner = dtype
        inner_prefix = prefix
        while isinstance(inner, ArrayType):
            inner_prefix = f"{inner_prefix}.element"
            inner = inner.elementType
        if isinstance(inner, StructType):
            for f in inner.fields:
                walk(f"{inner_prefix}.{f.name}", f.dataType, f.nullable)

    for field in schema.fields:
        walk(field.name, field.dataType, field.nullable)
    return rows


def describe_schema(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    """The schema Spark infers from the landed files, nested fields included, as rows.

    Inference is a distributed pass over the files; only the resulting schema (metadata)
    reaches the driver.
    """
    schema = read_landing(spark, paths, **options).schema
    return spark.createDataFrame(schema_rows(schema), "path string, type string, nullable boolean")

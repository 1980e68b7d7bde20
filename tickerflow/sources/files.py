"""File readers and writers: Parquet, delimited text and JSON.

Readers take explicit schemas and resolve columns by name, never by
position. Writers keep full timestamp precision in text formats and never
add an index column. An unknown format is an error, not an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

# Text form of naive timestamps, with all six fraction digits.
TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_NTZ_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

FORMATS = ("parquet", "csv", "tsv", "json")

# Read-side null marker no real field holds: an unquoted empty field reads as
# NULL, a quoted empty field stays an empty string.
NO_TEXT = "\u0000"

# Delimited files above this many bytes are read by several tasks each.
LARGE_FILE = 256 * 2**20


def _check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return fmt


def _cast_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken by name from string columns, cast to type;
    a column absent from the file is NULL, surplus columns are dropped."""
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset exists at ``path``; any other failure is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """One Parquet file, or every file under a folder, as one table; files
    missing some columns read NULL for them.

    With a ``schema`` no file is opened before the rows are read; without one,
    every file's footer is read first to find all columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("mergeSchema", "true") if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   large_file: int = LARGE_FILE) -> DataFrame:
    """UTF-8 delimited text with a header, columns matched by header name.

    Fields quoted with ``"`` may hold separators, quotes (doubled) and line
    breaks. An empty field is NULL; a quoted empty field is an empty string.

    One task reads one file, so that a quoted line break never ends a row. Where
    a file has more than ``large_file`` bytes, files are split over tasks instead
    (see :func:`_split_records`).
    """
    # Files whose header differs from the first one's are refused, not misread.
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": NO_TEXT}
    raw = spark.read.options(header="true", encoding="UTF-8", enforceSchema="false", **options).csv(path)
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if largest is not None and largest > large_file:
        raw = _parse_records(_split_records(spark, path), raw.columns, options)
    return _cast_by_name(raw, schema)


def _split_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record, text): delimited records, numbered from 1 in each file, read by several tasks a file.

    A line break ends a record when an even number of quotes stands before it.
    Each block of a file counts the quotes and record starts of its own lines for
    both cases, an even and an odd number of quotes before the block. Sums over
    one row per block then tell which case holds and how many records came
    before, and the lines of one record are joined again, across blocks too.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"), quotes.alias("quotes"))
             .withColumn("inside", (F.sum("quotes").over(in_block) - F.col("quotes")) % 2))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block")
              .agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("inside") == 0).alias("even"), F.count_if(F.col("inside") == 1).alias("odd"))
              .withColumn("open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
              .withColumn("earlier", F.coalesce(F.sum(F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd"))).over(before), F.lit(0)))
              .select("file", "block", "open", "earlier"))
    starts = (F.col("inside") == F.col("open")).cast("long")
    # Both sides cut the files into the same blocks; were that ever untrue, rows must not vanish.
    known = F.coalesce("earlier", F.raise_error(F.lit("files were split differently while they were read")).cast("long"))
    joined = (lines.join(blocks, ["file", "block"], "left")
              .select("file", "block", "line", "value", (known + F.sum(starts).over(in_block)).alias("record")))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    return joined.groupBy("file", "record").agg(F.array_join(parts["value"], "\n").alias("text"))


def _parse_records(records: DataFrame, names: Sequence[str], options: dict[str, str]) -> DataFrame:
    """Text columns ``names`` of delimited records; each file's first record is its header and must hold ``names``."""
    text = F.regexp_replace("text", "^\ufeff|\r$", "")
    fields = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    parsed = records.select("record", text.alias("text")).where("text <> ''").select(
        "record", F.from_csv("text", fields, options).alias("row"))
    header = F.array(*[F.col("row")[name] for name in names]) == F.array(*map(F.lit, names))
    checked = F.when(F.col("record") > 1, True).when(header, False).otherwise(
        F.raise_error(F.lit("a file's header differs from the first one's")).cast("boolean"))
    return parsed.where(checked).select("row.*")


def scan_json(spark: SparkSession, path: str, schema: T.StructType, form: str = "lines") -> DataFrame:
    """JSON Lines (``form="lines"``) or files that each hold one array of
    records (``form="array"``), read by name into ``schema``."""
    if form not in ("lines", "array"):
        raise ValueError(f"unknown JSON form {form!r}; expected 'lines' or 'array'")
    reader = (spark.read.schema(schema).option("timestampNTZFormat", TS_NTZ_READ_FORMAT)
              .option("mode", "PERMISSIVE"))
    if form == "array":
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def scan(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``path`` in a named format."""
    fmt = _check_format(fmt)
    if fmt == "parquet":
        df = scan_parquet(spark, path, schema)
        return df if schema is None else df.select(*[f.name for f in schema.fields])
    if schema is None:
        raise ValueError(f"{fmt} needs an explicit schema")
    if fmt in ("csv", "tsv"):
        return scan_delimited(spark, path, schema, "," if fmt == "csv" else "\t")
    return scan_json(spark, path, schema)


def scan_date(spark: SparkSession, path: str, date: str, column: str = "date") -> DataFrame:
    """Rows of one date from a date-partitioned table. Only that partition
    is listed and read; a missing date gives an empty result."""
    folder = f"{path.rstrip('/')}/{column}={date}"
    if not dataset_exists(spark, folder):
        return spark.read.parquet(path).where(F.lit(False))
    return spark.read.option("basePath", path).parquet(folder).where(F.col(column) == F.lit(date).cast("date"))


def write_parquet(df: DataFrame, path: str) -> None:
    """Snappy Parquet, replacing whatever the target folder held."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def _flat_only(df: DataFrame) -> None:
    nested = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    if nested:
        raise ValueError(f"delimited text holds flat tables only; nested: {nested}")


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """UTF-8 delimited text with a header; NULL as an empty field, text
    quoted where needed, timestamps to the microsecond."""
    _flat_only(df)
    (df.write.mode("overwrite").option("header", "true").option("sep", sep)
     .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", TS_NTZ_FORMAT).csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, nested columns kept nested."""
    (df.write.mode("overwrite").option("timestampNTZFormat", TS_NTZ_FORMAT)
     .option("encoding", "UTF-8").json(path))


def write(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` in a named format, replacing the target."""
    fmt = _check_format(fmt)
    if fmt == "parquet":
        write_parquet(df, path)
    elif fmt in ("csv", "tsv"):
        write_csv(df, path, "," if fmt == "csv" else "\t")
    else:
        write_json(df, path)


def clustered_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    A rebalance rather than a hash repartition: each partition value still
    goes to few tasks (few files per folder), but adaptive execution splits
    a value holding a large share of the rows (one busy hour or source) over
    several tasks and merges small ones, so no single task writes a hot
    folder alone.
    """
    return df.hint("rebalance", *by)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("date", "hour")) -> None:
    """One folder per partition value; rewriting replaces only the
    partitions present in ``df``. See :func:`clustered_for_write`."""
    (clustered_for_write(df, by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def append_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Append rows into partition folders, leaving existing rows in place."""
    clustered_for_write(df, by).write.mode("append").partitionBy(*by).parquet(path)

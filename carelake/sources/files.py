"""Landed-file scans and layered Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import file_extension


# Null marker for CSV reads that keep empty strings: an unquoted empty field reads as this marker
# (and so as NULL) while a quoted empty field ("") stays an empty string. NUL never occurs in text.
_CSV_NULL_MARKER = "\u0000"


# Written for an empty string in a partition column: a folder name can't be empty, and Spark would
# read the empty string back as NULL.
_EMPTY_PARTITION = "__EMPTY__"


def empty_marked(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` as it is written: partition columns hold no empty strings. Doing it twice changes nothing."""
    text = [f.name for f in df.schema.fields if f.name in partition_by and isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == "", _EMPTY_PARTITION).otherwise(F.col(c)) for c in text}) if text else df


def extension_glob(ext: str) -> str:
    """Case-insensitive file-name glob for one extension, e.g. ``*.[cC][sS][vV]``."""
    return "*." + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in ext)


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
             keep_empty_strings: bool | None = None, glob: str | None = None) -> DataFrame:
    """Read CSV files with a header row; types are inferred unless a schema is given.

    Values come back as written (no whitespace stripping, RFC 4180 quoting). An unquoted empty
    field is NULL; a quoted empty field ``""`` stays an empty string when ``keep_empty_strings``
    is set (the default with a declared schema) and is NULL otherwise. ``glob`` filters the file
    names of a folder.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if keep_empty_strings if keep_empty_strings is not None else schema is not None:
        reader = reader.option("nullValue", _CSV_NULL_MARKER)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def scan_json(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
              glob: str | None = None) -> DataFrame:
    """Read JSON Lines files; types are inferred unless a schema is given. NaN tokens are accepted."""
    reader = spark.read.option("allowNonNumericNumbers", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def _literal_path(folder: str, name: str) -> str:
    """Path of a file whose name may hold characters that Spark takes for a pattern."""
    return f"{folder.rstrip('/')}/" + "".join(f"\\{c}" if c in "{}[]*?\\" else c for c in name)


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[int]]:
    """The distinct header lines of CSV files, each with the places in ``paths`` of the files that have it."""
    place = {p.rsplit("/", 1)[-1].replace("\\", ""): k for k, p in enumerate(paths)}
    first = (spark.read.text(list(paths)).select(landed_name().alias("file"), "value", F.monotonically_increasing_id().alias("line"),
                                                 F.col("_metadata.file_block_start").alias("start"))
             .filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header")))
    found: dict[str, list[int]] = {}
    for r in first.collect():  # a row per listed file
        found.setdefault(r.header, []).append(place[r.file])
    return found


def landed_name() -> Column:
    """Name of the file a row comes from, as it was landed (Spark gives it percent-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def scan_listed(spark: SparkSession, folder: str, names: Sequence[str], schema: T.StructType,
                readers: dict[str, str]) -> DataFrame:
    """Read just the named files of a landing folder, each with the reader for its extension.

    CSV columns are matched by the names in each file's header, whatever their order; missing ones are NULL.
    A named file that isn't there raises an error. Rows get ``_landed_file``, the file's name.
    """
    out = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("_landed_file", T.StringType())]))
    for fmt in sorted(set(readers.values())):
        paths = [_literal_path(folder, n) for n in names if readers[n.rsplit(".", 1)[-1].lower()] == fmt]
        if not paths:
            continue
        if fmt == "json":
            frames = [scan_json(spark, paths, schema)]
        else:
            fields = {f.name.lower(): f for f in schema.fields}
            frames = []
            for header, places in csv_headers(spark, paths).items():
                own = [c.strip().strip('"') for c in header.lstrip("\ufeff").rstrip("\r").split(",")]
                order = T.StructType([fields.get(c.lower(), T.StructField(c or f"_c{k}", T.StringType())) for k, c in enumerate(own)])
                frames.append(scan_csv(spark, [paths[k] for k in places], order))
        for df in frames:
            out = out.unionByName(df.withColumn("_landed_file", landed_name()).select(
                *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], "_landed_file"))
    return out


def scan_by_extension(spark: SparkSession, folder: str, schema: T.StructType,
                      readers: dict[str, str] | None = None) -> DataFrame | None:
    """Read the files of a landing folder with the reader chosen by their case-insensitive extension.

    ``readers`` maps an extension to ``'csv'`` or ``'json'`` (default: ``.csv`` and ``.json``).
    Each format is one scan of the folder filtered by a case-insensitive name glob, with the
    declared ``schema``; Spark lists the folder, so no file list passes through the driver.
    Rows of all formats are combined by column name and get ``_landed_file`` (the file name).
    Files with any other extension are not read. ``None`` when no reader is configured.
    """
    readers = readers or {"csv": "csv", "json": "json"}
    frames = []
    for ext, fmt in sorted(readers.items()):
        glob = extension_glob(ext)
        df = (scan_csv(spark, folder, schema, glob=glob) if fmt == "csv"
              else scan_json(spark, folder, schema, glob=glob))
        frames.append(df.withColumn("_landed_file", landed_name()))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def accepted_extension(df: DataFrame, file_col: str, extensions: Sequence[str]) -> DataFrame:
    """Rows whose file name ends in one of the extensions (case-insensitive)."""
    return df.filter(file_extension(file_col).isin([e.lower() for e in extensions]))


# Folder of a table's versions. Spark's readers pass over names that start with an underscore, so rows
# that lie directly in the table's folder and its versions never mix.
_VERSIONS = "_versions"


def _version_folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """A table's version folders, oldest first, each with whether its write was finished."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(f"{path.rstrip('/')}/{_VERSIONS}")
    disk = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted(s.getPath().getName() for s in disk.listStatus(root)) if disk.exists(root) else []
    return [(f"{path.rstrip('/')}/{_VERSIONS}/{n}", disk.exists(hadoop.Path(root, f"{n}/_SUCCESS"))) for n in found]


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds a table's rows now: its newest finished version, or ``path`` if it was never replaced."""
    return next((folder for folder, finished in reversed(_version_folders(spark, path)) if finished), path)


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder for the next version of a table."""
    taken = _version_folders(spark, path)
    number = int(taken[-1][0].rsplit("/", 1)[-1].split("-")[0]) + 1 if taken else 1
    return f"{path.rstrip('/')}/{_VERSIONS}/{number:08d}-{uuid.uuid4().hex[:8]}"


def finish_version(spark: SparkSession, folder: str) -> None:
    """Mark a version as complete that was written by something that doesn't do so itself."""
    done = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ("ingestion_date",)) -> None:
    """Append to a Parquet table with one folder per partition value; existing files are never rewritten.

    A rebalance on the partition columns sends each partition value to one writer (one file per
    folder and task) while adaptive execution splits an oversized (hot) value across tasks.
    """
    folder = current_folder(df.sparkSession, path)
    _rebalanced(empty_marked(df, partition_by), partition_by).write.mode("append").partitionBy(*partition_by).parquet(folder)


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance on the partition columns over the session's shuffle width, hot values split by AQE."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.hint("rebalance", width, *partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), keep_layout: bool = False) -> None:
    """Create or fully replace a Parquet table, schema included.

    The rows go into a new version folder, which readers take up once Spark has marked it finished.
    Until then, and if the write breaks off, they see the old table; so ``df`` may itself read it.
    Earlier versions stay, for readers still on them, until the storage's own retention removes them.
    One writer at a time may replace a table. ``keep_layout`` writes the frame's partitioning as it
    is; for a clustered write, put the rows of ``empty_marked`` in order, since Spark sorts again if a partition column is changed after that.
    """
    df = df if keep_layout else empty_marked(df, partition_by)
    out = _rebalanced(df, partition_by) if partition_by and not keep_layout else df
    (out.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by).parquet(next_version(df.sparkSession, path)))


def publish(spark: SparkSession, path: str, name: str) -> None:
    """Let Spark's catalog name the current version of a table: ``spark.table(name)`` and SQL find it like any other.

    The catalog switches from the old version to the new one at once.
    """
    folder = current_folder(spark, path)
    columns = []
    for f in spark.read.parquet(folder).schema.fields:
        value = f"`{f.name}`"
        columns.append(f"CASE WHEN {value} = '{_EMPTY_PARTITION}' THEN '' ELSE {value} END AS {value}" if isinstance(f.dataType, T.StringType) else value)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{folder}`")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a (partitioned) Parquet layer; partition columns are restored from folder names.

    With a schema the partition values are read with the declared types instead of being
    inferred, and NULL partitions come back as NULL. ``columns`` fixes the output order.
    Empty strings in partition columns come back as they were written.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(current_folder(spark, path))
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.replace(_EMPTY_PARTITION, "", text) if text else df
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(current_folder(spark, path)).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise

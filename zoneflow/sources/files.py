"""File readers: delimited landing exports, folder listings and table scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

# How landing exports are written: ';'-separated with a header; a quote inside
# quoted text is doubled; timestamps carry their UTC offset.
LANDING_CSV = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A character that never occurs in exports: an unquoted empty field reads as
# null while a quoted empty field ("") reads as the empty string.
_NEVER = "\u0001"


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every CSV file under ``path``, one folder or several (recursively), with a header.

    With a declared ``schema`` nothing is inferred; without one, types are
    inferred (a second pass over the data).  Either way every file's header is
    checked, so files whose columns disagree fail the read instead of being
    combined by position.  Quoted fields may hold separators.  Large files are
    split over tasks; if text holds line breaks, say so with ``{"multiLine": "true"}``,
    which makes each file one task.
    """
    opts = dict(LANDING_CSV)
    opts.update(
        {
            "nullValue": _NEVER,
            "emptyValue": "",
            "recursiveFileLookup": "true",
            "mode": "FAILFAST",
        }
    )
    opts.update(options or {})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.option("enforceSchema", "false").csv(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder tree as a table: ``path, name, size, modificationTime`` (epoch ms).

    File contents are never read.  Hidden names (``_*``, ``.*``) are not listed.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modificationTime"),
    )


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a table folder; Parquet files of differing schemas are merged."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists, asked of its Hadoop file system (no Spark query)."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path without its file system, encoded as Spark states the paths of files."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toUri().getRawPath()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, hidden ones left out, asked of its Hadoop file system (no Spark query); none if it is missing."""
    if not path_exists(spark, folder):
        return []
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(n for n in (f.getPath().getName() for f in found) if n[0] not in "._")


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Bytes of all files under ``folder``, asked of its Hadoop file system (no Spark query)."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def path_has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True if ``path`` holds a readable table (a schema can be taken from it).

    A missing folder is answered by the file system, so no failing query is
    started for it.
    """
    if not path_exists(spark, path):
        return False
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False

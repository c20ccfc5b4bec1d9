"""Stored outputs: versioned mart tables, audience CSV files, and filesystem helpers.

Marts are replaced in full on every build. Each build writes a new version
folder; Spark's job commit marks a finished version with `_SUCCESS`, and
readers take the newest finished version. A failed or stopped build leaves
an unfinished folder that readers ignore, so every mart is wholly old or
wholly new. Old versions are left in place for the operator's retention
policy; this code only deletes scratch folders it created in the same call.

Paths go through Hadoop's FileSystem API, so they work on local disks, HDFS
and object stores alike.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="
MART_DATABASE = "marts"


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def finished_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Version folders of a table whose write committed, oldest first."""
    out = []
    for name in list_children(spark, table_path):
        if name.startswith(VERSION_PREFIX) and exists(spark, f"{table_path}/{name}/{SUCCESS_MARKER}"):
            out.append(f"{table_path}/{name}")
    return out


def write_version(df: DataFrame, table_path: str, run_id: str | None = None, partition_by=None) -> str:
    """Write `df` as a new version of the table; returns the version folder."""
    folder = f"{table_path.rstrip('/')}/{VERSION_PREFIX}{run_id or new_run_id()}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def read_current(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """The newest finished version of a stored table."""
    versions = finished_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"no finished version under {table_path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versions[-1])


def publish_tables(tables: dict, root: str, run_id: str | None = None, database: str = MART_DATABASE) -> dict:
    """Replace each named table by a new build under `root`; returns name -> folder of the build.

    `<database>.<name>` in the catalog always shows one finished build: it is
    switched, in one step, once the new build is written.
    """
    run_id = run_id or new_run_id()
    built = {}
    for name, df in tables.items():
        spark = df.sparkSession
        built[name] = write_version(df, f"{root.rstrip('/')}/builds/{name}", run_id)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{built[name]}`")
    return built


def audience_file_name(segment: str) -> str:
    """`audience_<segment>` in lower case with spaces as underscores, e.g. audience_at_risk."""
    return "audience_" + segment.lower().replace(" ", "_")


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write `df` as one UTF-8 CSV file with a header at `<folder>/<file_name>.csv`.

    The rows are produced in parallel and brought to a single writing task
    (a campaign tool takes one file), written into a scratch folder made by
    this call, and the part file is renamed into place; the scratch folder is
    removed afterwards. An existing target file is never overwritten.
    """
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{file_name}.csv"
    if exists(spark, target):
        raise FileExistsError(target)
    scratch = f"{folder.rstrip('/')}/_scratch_{new_run_id()}"
    df.repartition(1).write.options(**CSV_OPTIONS).csv(scratch)
    fs, scratch_path, jvm = _fs(spark, scratch)
    parts = [s.getPath() for s in fs.listStatus(scratch_path) if str(s.getPath().getName()).startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch}, found {len(parts)}")
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target))
    fs.delete(scratch_path, True)
    return target


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a file written by `write_single_csv` back with its schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)

"""Stored tables on any Hadoop-compatible file system.

Parquet has no atomic replace, no MERGE and no DELETE.  A stored table is
therefore a folder of immutable versions (``v00000001``, ``v00000002`` ...):
a writer builds the next version completely, Spark's commit protocol drops a
``_SUCCESS`` marker when it is whole, and readers always take the newest
committed version.  A job may read its own target while writing the next
version, a crash mid-write leaves the previous version current, and nothing
is ever deleted.

Working folders come from ``spark.checkpoint.dir``, the shared folder a
cluster names for reliable checkpoints; it is never a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_PREFIX = "v"
_VERSION_DIGITS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Where ``spark.checkpoint.dir`` is unset, a folder in the session's
    warehouse takes its place: all executors reach that one too.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return str(d).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of one job."""
    return f"{shared_work_dir(spark)}/shoplens-runs/{name}-{uuid.uuid4().hex[:12]}"


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_children(spark, path):
        if name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
            if path_exists(spark, f"{path}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
    return sorted(out)


def _version_path(path: str, version: int) -> str:
    return f"{path}/{_VERSION_PREFIX}{version:0{_VERSION_DIGITS}d}"


def current_version_path(spark: SparkSession, path: str) -> str | None:
    versions = _committed_versions(spark, path)
    return _version_path(path, versions[-1]) if versions else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version_path(spark, path) is not None


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists and its newest version holds data files; an empty partitioned table has none."""
    current = current_version_path(spark, path)
    return current is not None and any(not name.startswith(("_", ".")) for name in list_children(spark, current))


def earlier_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all versions of a stored table but the newest committed one, unfinished ones included."""
    current = current_version_path(spark, path)
    versions = sorted(name for name in list_children(spark, path) if name.startswith(_VERSION_PREFIX) and name[1:].isdigit())
    return [folder for folder in (f"{path}/{name}" for name in versions) if folder != current]


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a stored table."""
    current = current_version_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed version of a table under {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    together: bool = False,
) -> str:
    """Replace a stored table in full by committing a new version; returns its folder.

    ``together`` says that the rows of a partition lie in a few tasks already.
    """
    spark = df.sparkSession
    versions = _committed_versions(spark, path)
    target = _version_path(path, (versions[-1] + 1) if versions else 1)
    if partition_by and not together:
        df = df.hint("rebalance", *partition_by)  # a few files per folder, not one per task
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def replace_partitions(df: DataFrame, path: str, column: str, together: bool = False) -> None:
    """Write the partitions of ``column`` that ``df`` holds in place of the stored ones; others stay as they are.

    ``df`` must not be computed from the partitions it replaces.  ``together``
    is as in ``overwrite_table``.
    """
    dealt = df if together else df.hint("rebalance", column)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def upsert_by_key(new: DataFrame, path: str, key: list[str]) -> str:
    """Replace stored rows whose key matches a new row, keep the others, add the new rows.

    Creates the table on first use.  The next version is written completely
    before it becomes current, so readers never see a half-merged table.
    """
    spark = new.sparkSession
    if table_exists(spark, path):
        old = read_table(spark, path)
        merged = old.join(new.select(*key).distinct(), on=key, how="left_anti").unionByName(new)
    else:
        merged = new
    return overwrite_table(merged, path)

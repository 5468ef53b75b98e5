"""Write marketplace tables as a new snapshot folder.

Parquet has no multi-table transaction and Spark cannot overwrite a path it
is reading, so edits never write in place: every save goes to a fresh
folder, with one marker created before the first table and one after the
last. Readers refuse a folder that has only the first, so an interrupted save
leaves the previous snapshot as the current one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import CORE, MARKER, MONTH, STARTED, Delta, Marketplace, delta_path, table_path

BASE_FILE = "_BASE"


def _fs(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(p)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The checkpoint directory is the one storage location every executor
    and the driver can reach, so job outputs and stream progress go there.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return os.path.join(base, "marketlens", *parts)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it is absent."""
    fs, path = _fs(spark, folder)
    return [found.getPath().getName() for found in fs.listStatus(path)] if fs.exists(path) else []


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder unless ``target`` exists; whether it was moved."""
    fs, old = _fs(spark, source)
    _, new = _fs(spark, target)
    return not fs.exists(new) and bool(fs.rename(old, new))


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, path = _fs(spark, os.path.join(folder, name))
    fs.create(path, False).close()


def new_snapshot_dir(spark: SparkSession, root: str | None = None) -> str:
    root = root or shared_dir(spark, "snapshots")
    return os.path.join(root, f"snapshot-{uuid.uuid4().hex}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    fs, p = _fs(spark, os.path.join(folder, MARKER))
    return bool(fs.exists(p))


def by_month(m: Marketplace, name: str) -> DataFrame:
    """``purchases`` or ``order_lines`` with the month in which each order was made.

    Lines of unknown orders, and of order ids in use in several months, have none.
    Rows are dealt out by month in pieces of like size, so that a month gets few files.
    """
    month = (F.year("created_at") * 100 + F.month("created_at")).alias(MONTH)
    if name == "purchases":
        rows = m.purchases.select("*", month)
    else:
        months = m.purchases.select("order_id", month).groupBy("order_id").agg(F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last"))
        rows = m.order_lines.join(months, "order_id", "left").select(
            *m.order_lines.columns, F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias(MONTH))
    return rows.hint("rebalance", MONTH).sortWithinPartitions(MONTH, "order_id")


def write_counted(rows: DataFrame, target: str, fmt: str = "parquet", folders: tuple[str, ...] = ()) -> int:
    """Write ``rows`` as a new dataset, with ``folders`` by column; returns how many there were, counted on the way."""
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt).option("header", True).partitionBy(
        *folders).save(target)
    return counted.get["rows"]


def save_snapshot(
    spark: SparkSession,
    m: Marketplace,
    target: str,
    tables: tuple[str, ...] = CORE,
    monthly: bool = False,
) -> DataFrame:
    """Write ``tables`` of ``m`` under ``target``, then mark the folder complete.

    ``target`` must be a new folder; writing into the folder a table was
    read from is refused. Returns (table_name, row_count) of what was written.
    A snapshot with edits is written whole, which ends its chain of changes.
    With ``monthly``, orders and their lines are stored by month, and reports
    on a period read only its months.
    """
    if m.path and os.path.normpath(target) == os.path.normpath(m.path):
        raise ValueError("refusing to write a snapshot into the folder it is read from")
    fs, tp = _fs(spark, target)
    if fs.exists(tp):
        raise ValueError(f"snapshot folder already exists: {target}")
    _mark(spark, target, STARTED)
    counts = []
    for name in tables:
        stored = (by_month(m, name), (MONTH,)) if monthly and name in ("purchases", "order_lines") else (m.table(name), ())
        counts.append((name, write_counted(stored[0], table_path(target, name), folders=stored[1])))
    _mark(spark, target, MARKER)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_changes(spark: SparkSession, m: Marketplace, changed: dict[str, DataFrame | Delta],
                  target: str | None = None) -> str:
    """Write only what changed as a snapshot layered on ``m``'s folder.

    A table's ``Delta`` costs only its own rows; a DataFrame replaces the
    table. The new folder names its base in a ``_BASE`` file, where readers
    find the rest. The completion marker is created last. Returns the folder.
    """
    if not m.path:
        raise ValueError("the marketplace has no source folder to layer changes on")
    target = target or new_snapshot_dir(spark)
    if os.path.normpath(target) == os.path.normpath(m.path):
        raise ValueError("refusing to write changes into the folder they are read from")
    _mark(spark, target, STARTED)
    for name, change in changed.items():
        parts = ({delta_path(target, name, "added"): change.added, delta_path(target, name, "deleted"): change.deleted}
                 if isinstance(change, Delta) else {table_path(target, name): change})
        for path, rows in parts.items():
            if rows is not None:
                rows.write.mode("errorifexists").parquet(path)
    _write_text(spark, os.path.join(target, BASE_FILE), m.path)
    _mark(spark, target, MARKER)
    return target

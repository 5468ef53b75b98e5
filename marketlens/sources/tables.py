"""Declared schemas of the marketplace tables and a typed, checked loader.

Every table is one Parquet dataset named ``<table>.parquet`` under a
snapshot folder. Loading is lazy: only Parquet footers are read here, so a
later ``select``/``where`` still prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, TS, B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column types of every table, in stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", L), ("email", S), ("role", S)),
    "sellers": _schema(
        ("vendor_id", L), ("user_id", L), ("business_name", S), ("owner_name", S),
        ("phone", S), ("gst_number", S), ("address", S), ("city", S), ("state", S),
        ("commission_percentage", D), ("status", S),
    ),
    "buyers": _schema(("customer_id", L), ("user_id", L), ("name", S), ("phone", S)),
    "products": _schema(
        ("product_id", L), ("vendor_id", L), ("category", S), ("name", S),
        ("description", S), ("price", D), ("current_stock", L),
        ("low_stock_threshold", L), ("status", S),
    ),
    "purchases": _schema(
        ("order_id", L), ("customer_id", L), ("total_amount", D), ("status", S),
        ("created_at", TS), ("payment_method", S),
    ),
    "order_lines": _schema(
        ("order_id", L), ("product_id", L), ("vendor_id", L), ("quantity", L),
        ("price_per_unit", D),
    ),
    "reviews": _schema(
        ("review_id", L), ("customer_id", L), ("product_id", L), ("rating", L),
        ("comment", S), ("created_at", TS),
    ),
    "seller_applications": _schema(
        ("application_id", L), ("email", S), ("business_name", S), ("owner_name", S),
        ("phone", S), ("gst_number", S), ("city", S), ("state", S), ("submitted_at", TS),
    ),
    "status_changes": _schema(
        ("change_id", L), ("entity", S), ("entity_id", L), ("new_status", S),
        ("requested_at", TS),
    ),
    "stock_receipts": _schema(
        ("receipt_id", L), ("product_id", L), ("quantity", L), ("received_at", TS),
    ),
}

# Tables without which no analysis can run.
REQUIRED = ("sellers", "products", "purchases", "order_lines")
# Tables that load as empty typed tables when absent.
OPTIONAL = ("reviews", "buyers", "users")
# The seven tables of a marketplace snapshot.
CORE = ("users", "sellers", "buyers", "products", "purchases", "order_lines", "reviews")
# Request and movement feeds read by the edit and stock jobs.
FEEDS = ("seller_applications", "status_changes", "stock_receipts")

# Stored types that can be read as a declared type without loss.
_WIDENS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType),
    T.StringType: (T.StringType,),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType),
    T.BooleanType: (T.BooleanType,),
}


class SchemaError(ValueError):
    """A table or column is missing or has a type that cannot be read as declared."""


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


# Files that a snapshot's writer creates before its first and after its last table.
STARTED = "_SNAPSHOT_STARTED"
MARKER = "_SNAPSHOT_COMPLETE"


# Partition column of order tables stored by month: the year x 100 + month in which the order was made.
MONTH = "order_month"


def month_number(day) -> int:
    return day.year * 100 + day.month


def _exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(p)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def conform(df: DataFrame, name: str, defaults: dict | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and cast to it.

    A missing column raises unless ``defaults`` gives a value for it; a
    stored type that cannot be widened to the declared one raises too.
    """
    defaults = defaults or {}
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name not in stored:
            if f.name in defaults:
                cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
                continue
            raise SchemaError(f"table {name}: missing column {f.name}")
        if not isinstance(stored[f.name], _WIDENS[type(f.dataType)]):
            raise SchemaError(
                f"table {name}: column {f.name} is {stored[f.name].simpleString()}, "
                f"cannot be read as {f.dataType.simpleString()}"
            )
        c = F.col(f.name)
        cols.append((c if stored[f.name] == f.dataType else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def _base_of(spark: SparkSession, path: str) -> str | None:
    """The base folder of a layered snapshot (written by an edit), if any."""
    marker = os.path.join(path, "_BASE")
    if not _exists(spark, marker):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(marker)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return text.strip() or None


@dataclass
class Delta:
    """What an edit does to a table: keys whose rows go, then rows that come.

    ``deleted`` holds values of the table's first column. A changed row is
    deleted and added again. Either part may be missing.
    """

    added: DataFrame | None = None
    deleted: DataFrame | None = None

    def apply(self, table: DataFrame) -> DataFrame:
        if self.deleted is not None:
            key = table.columns[0]
            table = table.join(self.deleted.select(key), key, "left_anti").select(*table.columns)
        return table if self.added is None else table.unionByName(self.added)


def delta_path(path: str, name: str, part: str) -> str:
    return os.path.join(path, f"{name}.{part}.parquet")


def resolve_table(spark: SparkSession, path: str, name: str) -> tuple[str | None, list[str]]:
    """Where a table is stored whole, and the snapshots that changed it since, oldest first.

    Layered snapshots are followed to their base. One whose writing began but
    did not end is refused.
    """
    seen, changed = set(), []
    while path and path not in seen:
        seen.add(path)
        if _exists(spark, os.path.join(path, STARTED)) and not _exists(spark, os.path.join(path, MARKER)):
            raise SchemaError(f"snapshot {path} was not written to its end")
        p = table_path(path, name)
        if _exists(spark, p):
            return p, changed[::-1]
        if any(_exists(spark, delta_path(path, name, part)) for part in ("added", "deleted")):
            changed.append(path)
        path = _base_of(spark, path)
    return None, changed[::-1]


def _stored_delta(spark: SparkSession, path: str, name: str) -> Delta:
    part = lambda kind: spark.read.parquet(p) if _exists(spark, p := delta_path(path, name, kind)) else None
    return Delta(part("added"), part("deleted"))


def read_as_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table under whatever column names it is stored with; edited tables have the standard ones."""
    p, changed = resolve_table(spark, path, name)
    return spark.read.parquet(p) if p and not changed else read_table(spark, path, name)


def read_table(spark: SparkSession, path: str, name: str, required: bool = True,
               defaults: dict | None = None, months: tuple[int, int] | None = None) -> DataFrame:
    """Read one table with its declared schema; an absent optional table is empty.

    ``defaults`` gives values for columns that the stored table may lack. Of a
    table stored by month, only ``months`` (first, last) are read if given,
    and rows of no known month.
    """
    p, changed = resolve_table(spark, path, name)
    if p is None and required:
        raise SchemaError(f"table {name}: not found at {table_path(path, name)}")
    if name == "products":
        defaults = {"status": "Active", **(defaults or {})}
    if p is None:
        table = empty_table(spark, name)
    else:
        stored = spark.read.parquet(p)
        if months and MONTH in stored.columns:
            stored = stored.where(F.col(MONTH).isNull() | F.col(MONTH).between(*months))
        table = conform(stored, name, defaults)
    for folder in changed:
        table = _stored_delta(spark, folder, name).apply(table)
    return table


class Marketplace:
    """The tables of one marketplace snapshot as lazy DataFrames.

    Tables are opened on first use, so a job reads the footers of the
    tables it touches and no others. ``replace`` returns a new bundle with
    some tables swapped (a scoped view, or the result of an edit).
    """

    def __init__(self, spark: SparkSession | None = None, path: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.tables: dict[str, DataFrame] = dict(tables or {})
        self.swapped = set(self.tables)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.spark is None or self.path is None or name not in SCHEMAS:
                raise AttributeError(name)
            self.tables[name] = read_table(self.spark, self.path, name, required=name in REQUIRED)
        return self.tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "path", "tables"):
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **changed: DataFrame) -> "Marketplace":
        new = Marketplace(self.spark, self.path, {**self.tables, **changed})
        new.swapped = self.swapped | set(changed)
        return new

    def of_months(self, name: str, first, last) -> DataFrame:
        """``purchases`` or ``order_lines`` with at least the rows of orders made from ``first`` to ``last``.

        Of a snapshot stored by month no other months are read. Lines are
        stored with the month that their order had then, so all are read if
        orders have been edited since.
        """
        if name in self.swapped or (name == "order_lines" and resolve_table(self.spark, self.path, "purchases")[1]):
            return self.table(name)
        return read_table(self.spark, self.path, name, months=(month_number(first), month_number(last)))


def load_marketplace(spark: SparkSession, path: str, check: bool = False) -> Marketplace:
    """Open a snapshot folder lazily; with ``check`` every core table is opened now.

    Required tables fail when absent; optional tables and the request
    feeds load as empty typed tables.
    """
    m = Marketplace(spark, path)
    if check:
        for n in REQUIRED + OPTIONAL:
            m.table(n)
    return m


def load_summary(m: Marketplace) -> DataFrame:
    """One row per core table: stored row count and rows with a null first column.

    Each table is counted by its own one-row aggregate (partial counts per
    task, merged once), then the seven rows are unioned.
    """
    parts = []
    for n in CORE:
        key = SCHEMAS[n].fields[0].name
        parts.append(
            m.table(n).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            ).select(F.lit(n).alias("table_name"), "row_count", "null_key_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

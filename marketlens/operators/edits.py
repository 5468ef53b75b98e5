"""Batch edits of the catalogue and vendor tables.

Each edit takes a DataFrame of requests and returns the rows it adds to and
removes from tables, plus a report; ``write`` persists just these rows as
a snapshot layered on the one being read, which stays as it is.
Requests that must be applied in order (status changes) are resolved
with ordered windows per entity instead of a driver-side loop.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue
from marketlens.functions.ranking import global_rank
from marketlens.sources.snapshots import write_changes
from marketlens.sources.tables import SCHEMAS, Delta, Marketplace

NEW_VENDOR_STATUS = "Pending"
NEW_VENDOR_COMMISSION = 10.0
REQUIRED_APPLICATION_FIELDS = ["email", "business_name", "owner_name", "gst_number"]
# Allowed status transitions offered by the admin screens, per entity:
# the statuses a request may move to, and the statuses an entity can be in.
VENDOR_TARGETS = ["Active", "Suspended"]
VENDOR_STATES = ["Pending", "Active", "Suspended"]
PRODUCT_TARGETS = ["Active", "Disabled"]
PRODUCT_STATES = ["Active", "Disabled"]


@dataclass
class EditResult:
    """An edit of ``before``: a report, and the rows that come and go in each table."""

    before: Marketplace
    report: DataFrame
    deltas: dict[str, Delta]

    @property
    def changed(self) -> dict[str, DataFrame]:
        """The edited tables as a whole."""
        return {name: delta.apply(self.before.table(name)) for name, delta in self.deltas.items()}

    def write(self, m: Marketplace, target: str | None = None) -> str:
        return write_changes(m.spark, m, self.deltas, target)


def _one(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias(alias))


def _named(m: Marketplace, key: str, *tables: str) -> DataFrame:
    """Every value of ``key`` in any of the tables."""
    return reduce(DataFrame.unionByName, (m.table(name).select(key) for name in tables))


def register_vendors(m: Marketplace, applications: DataFrame | None = None) -> EditResult:
    """Accept complete applications with a new email; append vendor accounts and Pending sellers.

    Rows with the same application_id are one application. Applications
    are taken by (submitted_at, application_id); an email is accepted once
    (the first complete application carrying it) unless an account already
    has it. Accepted ones get ids max + their position among accepted.
    """
    apps = (m.seller_applications if applications is None else applications).dropDuplicates(["application_id"])
    missing = F.lit(False)
    for c in REQUIRED_APPLICATION_FIELDS:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    known = m.users.select("email").where(F.col("email").isNotNull()).distinct()
    eligible = apps.where(~missing).join(known, "email", "left_anti")
    # First complete application per email: an aggregate, so a repeated email never lands in one task.
    first = eligible.groupBy("email").agg(
        F.min(F.struct("submitted_at", "application_id")).alias("_f")
    ).select(F.col("_f.application_id").alias("application_id"))
    accepted = apps.join(first, "application_id", "left_semi")
    numbered = global_rank(accepted, [F.col("submitted_at"), F.col("application_id")], "_pos")
    bases = _one(m.users, "user_id", "_u").crossJoin(_one(m.sellers, "vendor_id", "_v"))
    ids = numbered.crossJoin(F.broadcast(bases)).select(
        "*",
        (F.col("_u") + F.col("_pos")).alias("user_id"),
        (F.col("_v") + F.col("_pos")).alias("vendor_id"),
    )
    report = apps.select("application_id", missing.alias("_missing")).join(
        ids.select("application_id", "user_id", "vendor_id"), "application_id", "left"
    ).select(
        "application_id",
        F.when(F.col("_missing"), "missing_field")
        .when(F.col("user_id").isNull(), "email_exists")
        .otherwise("accepted")
        .alias("outcome"),
        "user_id",
        "vendor_id",
    )
    new_users = ids.select("user_id", "email", F.lit("vendor").alias("role"))
    new_sellers = ids.select(
        "vendor_id", "user_id", "business_name", "owner_name", "phone",
        F.upper("gst_number").alias("gst_number"), F.lit(None).cast("string").alias("address"),
        "city", "state", F.lit(NEW_VENDOR_COMMISSION).alias("commission_percentage"),
        F.lit(NEW_VENDOR_STATUS).alias("status"),
    )
    return EditResult(m, report, {"users": Delta(new_users), "sellers": Delta(new_sellers)})


def _apply_in_order(reqs: DataFrame, current: DataFrame, entity: str, targets: list[str],
                    states: list[str], null_means: str | None) -> DataFrame:
    """Resolve one entity type's requests in (requested_at, change_id) order.

    Every allowed transition leads to one of ``targets`` from any other
    known state, so after any request for a target the entity is in that
    target (it either moved there or already was). The state a request
    sees is therefore the latest earlier target request, else the stored
    status; an unknown stored status never changes. Two ordered windows
    per entity give every request's outcome without a sequential loop.
    """
    r = reqs.where(F.col("entity") == entity).join(
        current.select(F.col("_id").alias("entity_id"), F.col("_status").alias("_stored"), F.lit(True).alias("_found")),
        "entity_id", "left",
    )
    eff_stored = F.coalesce(F.col("_stored"), F.lit(null_means)) if null_means else F.col("_stored")
    w = Window.partitionBy("entity_id").orderBy("requested_at", "change_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_target = F.col("new_status").isin(targets)
    r = r.withColumn("_known", eff_stored.isin(states))
    r = r.withColumn("_eff", F.coalesce(F.last(F.when(is_target, F.col("new_status")), ignorenulls=True).over(before), eff_stored))
    r = r.withColumn("_applied", F.coalesce(F.col("_found"), F.lit(False)) & F.coalesce(F.col("_known"), F.lit(False))
                     & is_target & (F.col("_eff") != F.col("new_status")))
    r = r.withColumn(
        "old_status",
        F.when(F.col("_found"), F.coalesce(F.last(F.when(F.col("_applied"), F.col("new_status")), ignorenulls=True).over(before),
                                           F.col("_stored"))),
    )
    return r.select(
        "change_id", "entity", "entity_id", "old_status", "new_status",
        F.when(F.col("_found").isNull(), "unknown_id").when(F.col("_applied"), "applied").otherwise("not_allowed").alias("result"),
        "requested_at",
    )


def _final_status(report: DataFrame, entity: str) -> DataFrame:
    applied = report.where((F.col("entity") == entity) & (F.col("result") == "applied"))
    return applied.groupBy("entity_id").agg(
        F.max_by("new_status", F.struct("requested_at", "change_id")).alias("_new")
    )


def apply_status_changes(m: Marketplace, changes: DataFrame | None = None) -> EditResult:
    """Apply seller and product status requests in time order with the allowed transitions."""
    reqs = (m.status_changes if changes is None else changes).dropDuplicates(["change_id"])
    vendors = m.sellers.select(F.col("vendor_id").alias("_id"), F.col("status").alias("_status"))
    products = m.products.select(F.col("product_id").alias("_id"), F.col("status").alias("_status"))
    v = _apply_in_order(reqs, vendors, "vendor", VENDOR_TARGETS, VENDOR_STATES, None)
    p = _apply_in_order(reqs, products, "product", PRODUCT_TARGETS, PRODUCT_STATES, "Active")
    other = reqs.where(~F.col("entity").isin("vendor", "product") | F.col("entity").isNull()).select(
        "change_id", "entity", "entity_id", F.lit(None).cast("string").alias("old_status"), "new_status",
        F.lit("unknown_id").alias("result"), "requested_at",
    )
    full = v.unionByName(p).unionByName(other)
    changed = {}
    for table, entity, key in (("sellers", "vendor", "vendor_id"), ("products", "product", "product_id")):
        final = _final_status(full, entity).withColumnRenamed("entity_id", key)
        rows = m.table(table).join(final, key).withColumn("status", F.col("_new")).select(*SCHEMAS[table].fieldNames())
        changed[table] = Delta(rows, final.select(key))
    report = full.select("change_id", "entity", "entity_id", "old_status", "new_status", "result")
    return EditResult(m, report, changed)


def delete_products(m: Marketplace, ids: DataFrame) -> EditResult:
    """Remove products by id; order lines and reviews keep every row."""
    gone = ids.select(F.col("product_id").cast("bigint").alias("product_id")).distinct()
    delta = Delta(deleted=gone)
    return EditResult(m, delta.apply(m.products), {"products": delta})


def delete_vendors(m: Marketplace, emails: DataFrame) -> EditResult:
    """Remove users with the given emails and the seller linked to each email's lowest user id."""
    wanted = emails.select("email").distinct()
    users_gone = m.users.join(wanted, "email", "left_semi")
    owners = users_gone.groupBy("email").agg(F.min("user_id").alias("user_id")).select("user_id")
    sellers_gone = m.sellers.join(owners, "user_id", "left_semi")
    report = users_gone.select(F.lit("users").alias("table_name"), F.col("user_id").alias("removed_id")).unionByName(
        sellers_gone.select(F.lit("sellers").alias("table_name"), F.col("vendor_id").alias("removed_id"))
    )
    return EditResult(m, report, {
        "users": Delta(deleted=users_gone.select("user_id")), "sellers": Delta(deleted=sellers_gone.select("vendor_id")),
    })


def clone_catalog(m: Marketplace, vendor_id: int, n: int = 4, seed: int = 42) -> EditResult:
    """Give a vendor copies of n sampled products with their order history under new keys.

    Products are sampled by a seeded hash of their id. Copied lines move to
    the new product ids and the target vendor; copied orders get new ids
    and totals recomputed from the copied lines only; reviews follow
    their product. New ids continue after the highest that any table names,
    so copies never inherit the lines or reviews of deleted products.
    """
    if vendor_id is None:
        raise ValueError("vendor_id is required")
    rank_key = F.xxhash64(F.lit(seed), F.col("product_id"))
    picked = m.products.orderBy(rank_key, F.col("product_id")).limit(n)
    pmax = _one(_named(m, "product_id", "products", "order_lines", "reviews"), "product_id", "_pmax")
    prod_map = global_rank(picked.select("product_id"), [F.col("product_id")], "_i").crossJoin(F.broadcast(pmax)).select(
        F.col("product_id").alias("_old"), (F.col("_pmax") + F.col("_i")).alias("_new")
    )
    new_products = picked.join(prod_map, picked.product_id == prod_map._old).select(
        *[F.col("_new").alias("product_id") if c == "product_id"
          else (F.lit(vendor_id).cast("bigint").alias("vendor_id") if c == "vendor_id" else F.col(c))
          for c in SCHEMAS["products"].fieldNames()]
    )
    lines = m.order_lines.join(prod_map, m.order_lines.product_id == prod_map._old)
    omax = _one(_named(m, "order_id", "purchases", "order_lines"), "order_id", "_omax")
    order_map = global_rank(lines.select("order_id").distinct(), [F.col("order_id")], "_i").crossJoin(F.broadcast(omax)).select(
        F.col("order_id").alias("_oold"), (F.col("_omax") + F.col("_i")).alias("_onew")
    )
    new_lines = lines.join(order_map, lines.order_id == order_map._oold).select(
        F.col("_onew").alias("order_id"), F.col("_new").alias("product_id"),
        F.lit(vendor_id).cast("bigint").alias("vendor_id"), "quantity", "price_per_unit",
    )
    totals = new_lines.groupBy("order_id").agg(F.sum(line_revenue()).cast("double").alias("_total"))
    new_orders = m.purchases.join(order_map, m.purchases.order_id == order_map._oold).join(
        totals, F.col("_onew") == totals.order_id
    ).select(
        F.col("_onew").alias("order_id"), "customer_id", F.col("_total").alias("total_amount"), "status",
        "created_at", "payment_method",
    )
    rmax = _one(m.reviews, "review_id", "_rmax")
    revs = m.reviews.join(prod_map, m.reviews.product_id == prod_map._old)
    new_reviews = global_rank(revs, [F.col("review_id")], "_i").crossJoin(F.broadcast(rmax)).select(
        (F.col("_rmax") + F.col("_i")).alias("review_id"), "customer_id", F.col("_new").alias("product_id"),
        "rating", "comment", "created_at",
    )
    report = (
        new_products.select(F.lit("products").alias("table_name"), F.col("product_id").alias("new_id"))
        .unionByName(new_orders.select(F.lit("purchases").alias("table_name"), F.col("order_id").alias("new_id")))
        .unionByName(new_reviews.select(F.lit("reviews").alias("table_name"), F.col("review_id").alias("new_id")))
    )
    return EditResult(m, report, {
        "products": Delta(new_products), "order_lines": Delta(new_lines), "purchases": Delta(new_orders), "reviews": Delta(new_reviews),
    })

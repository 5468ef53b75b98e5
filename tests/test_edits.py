"""Edge cases of the batch edits on made-up request rows (test input, not real accounts)."""

import datetime as dt
import os

from marketlens.operators import catalog, edits
from marketlens.plans import jobs
from marketlens.sources import snapshots
from marketlens.sources.tables import SCHEMAS, Marketplace, load_marketplace
from tests.conftest import data_dir

D = dt.datetime(2026, 3, 1)


def _m(spark, **rows):
    return Marketplace(tables={n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def test_status_changes_follow_time_order_and_allowed_moves(spark):
    sellers = [(1, 11, "A", None, None, None, None, None, None, 10.0, "Pending"),
               (2, 12, "B", None, None, None, None, None, None, 10.0, "Active ")]
    products = [(5, 1, "Toys", "P", None, 1.0, 3, 5, None), (6, 1, "Toys", "Q", None, 1.0, 3, 5, "Disabled")]
    changes = [
        (1, "vendor", 1, "Active", D),
        (2, "vendor", 1, "Active", D + dt.timedelta(hours=1)),
        (3, "vendor", 1, "Suspended", D + dt.timedelta(hours=2)),
        (3, "vendor", 1, "Suspended", D + dt.timedelta(hours=2)),
        (4, "vendor", 1, "Pending", D + dt.timedelta(hours=3)),
        (5, "vendor", 2, "Suspended", D),
        (6, "vendor", 99, "Active", D),
        (7, "product", 5, "Disabled", D),
        (8, "product", 5, "Active", D + dt.timedelta(days=1)),
        (9, "product", 6, "disabled", D),
        (10, "product", 6, "Active", D + dt.timedelta(days=1)),
    ]
    m = _m(spark, sellers=sellers, products=products, status_changes=changes)
    res = edits.apply_status_changes(m)
    got = {r.change_id: (r.old_status, r.result) for r in res.report.collect()}
    assert got == {
        1: ("Pending", "applied"), 2: ("Active", "not_allowed"), 3: ("Active", "applied"),
        4: ("Suspended", "not_allowed"), 5: ("Active ", "not_allowed"), 6: (None, "unknown_id"),
        7: (None, "applied"), 8: ("Disabled", "applied"), 9: ("Disabled", "not_allowed"),
        10: ("Disabled", "applied"),
    }
    final = {r.vendor_id: r.status for r in res.changed["sellers"].collect()}
    assert final == {1: "Suspended", 2: "Active "}
    assert {r.product_id: r.status for r in res.changed["products"].collect()} == {5: "Active", 6: "Active"}


def test_sign_ups_reject_incomplete_and_known_emails(spark):
    users = [(1, "admin@shop.test", "admin"), (2, "Taken@shop.test", "vendor")]
    sellers = [(4, 2, "B", None, None, None, None, None, None, 10.0, "Active")]
    apps = [
        (10, "new@shop.test", "Shop", "Owner", "1", "ab12", "C", "S", D),
        (11, "new@shop.test", "Shop 2", "Owner", "1", "cd34", "C", "S", D + dt.timedelta(hours=1)),
        (12, "taken@shop.test", "Shop 3", "Owner", "1", "ef56", "C", "S", D),
        (13, "Taken@shop.test", "Shop 4", "Owner", "1", "gh78", "C", "S", D),
        (14, "other@shop.test", "Shop 5", "Owner", "1", "", "C", "S", D),
        (15, "space@shop.test", "Shop 6", "Owner", "1", " ", "C", "S", D + dt.timedelta(hours=2)),
        (15, "space@shop.test", "Shop 6", "Owner", "1", " ", "C", "S", D + dt.timedelta(hours=2)),
    ]
    res = edits.register_vendors(_m(spark, users=users, sellers=sellers, seller_applications=apps))
    got = {r.application_id: (r.outcome, r.user_id, r.vendor_id) for r in res.report.collect()}
    assert got == {
        10: ("accepted", 3, 5), 11: ("email_exists", None, None), 12: ("accepted", 4, 6),
        13: ("email_exists", None, None), 14: ("missing_field", None, None), 15: ("accepted", 5, 7),
    }
    new = {r.vendor_id: (r.gst_number, r.status) for r in res.changed["sellers"].collect() if r.vendor_id > 4}
    assert new == {5: ("AB12", "Pending"), 6: ("EF56", "Pending"), 7: (" ", "Pending")}


def test_edits_write_only_their_own_rows_and_add_up(spark, tmp_path):
    """Four edits in a row, each on the snapshot of the one before."""
    source, step = data_dir("sf0.001"), lambda n: str(tmp_path / f"step{n}")
    first = load_marketplace(spark, source)
    jobs.register_vendors(spark, source, target=step(1)).count()
    changes = spark.createDataFrame([(1, "vendor", 2, "Suspended", D), (2, "product", 5, "Disabled", D)], SCHEMAS["status_changes"])
    second = load_marketplace(spark, step(1))
    result = edits.apply_status_changes(second, changes)
    result.write(second, step(2))
    jobs.delete_products(spark, step(2), spark.createDataFrame([(7,), (8,)], "product_id bigint"), target=step(3))
    copies = jobs.clone_catalog(spark, step(3), vendor_id=3, n=2, target=step(4)).groupBy("table_name").count().collect()

    written = sorted(f for f in os.listdir(step(4)) if f.endswith(".parquet"))
    assert written == [f"{name}.added.parquet" for name in ("order_lines", "products", "purchases", "reviews")]
    new_lines = spark.read.parquet(f"{step(4)}/order_lines.added.parquet")
    last = load_marketplace(spark, step(4))
    assert first.order_lines.unionByName(new_lines).exceptAll(last.order_lines).isEmpty()
    assert last.order_lines.count() == first.order_lines.count() + new_lines.count()
    assert last.products.count() == first.products.count() - 2 + dict(copies)["products"]
    assert last.products.where("product_id = 5").first().status == "Disabled" and last.products.where("product_id IN (7, 8)").isEmpty()
    assert last.sellers.where("vendor_id = 2").first().status == "Suspended"
    assert last.sellers.count() == second.sellers.count() > first.sellers.count()

    # A full copy holds the same rows without the chain.
    counts = dict(snapshots.save_snapshot(spark, last, step(5)).collect())
    copy = load_marketplace(spark, step(5))
    for name, rows in counts.items():
        assert rows == last.table(name).count() == copy.table(name).count()
        assert copy.table(name).exceptAll(last.table(name)).isEmpty()
    assert jobs.normalize_products(spark, step(4)).count() == last.products.count()


def test_literal_search_takes_every_character_as_it_is(spark):
    products = [(1, 1, "Toys", "Learn C++ (blue)", None, 1.0, 3, 5, None), (2, 1, "Toys", "Learn C blue", None, 1.0, 3, 5, None)]
    m = _m(spark, products=products, sellers=[(1, 11, "A", None, None, None, None, None, None, 10.0, "Active")])
    assert [r.product_id for r in catalog.search_products(m, " c++ (BLUE) ", regex=False).collect()] == [1]
    assert [r.product_id for r in catalog.search_products(m, "c .*ue$").collect()] == [2]

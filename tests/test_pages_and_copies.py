"""The admin page, copied catalogues, deletions and estimates against plain SQL on the same tables."""

import bisect

from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.sources.tables import load_marketplace
from tests.compare import duck
from tests.conftest import data_dir

VALID = "status IS DISTINCT FROM 'Cancelled'"


def test_admin_page_shows_what_the_tables_hold(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    page, details = {}, []
    for r in jobs.admin_dashboard(spark, folder).collect():
        page.setdefault(r.section, {})[r.position] = (r.label, r.value)
        if r.section == "low_stock":
            details.append((r.position, r.category, r.threshold))
    assert all(sorted(rows) == list(range(1, len(rows) + 1)) for rows in page.values())
    headline = dict(page["headline"].values())
    orders, gmv = con.execute(f"SELECT COUNT(*), SUM(total_amount) FROM purchases WHERE {VALID}").fetchone()
    assert headline["order_count"] == orders and abs(headline["gmv"] - gmv) < 0.01
    assert dict(page["entities"].values())["total_products"] == con.execute("SELECT COUNT(*) FROM products").fetchone()[0]
    shown = con.execute("SELECT category, low_stock_threshold FROM products WHERE current_stock <= low_stock_threshold ORDER BY product_id LIMIT 5").fetchall()
    assert [d[1:] for d in sorted(details)] == shown
    low = con.execute("SELECT name, current_stock FROM products WHERE current_stock <= low_stock_threshold ORDER BY product_id LIMIT 5").fetchall()
    assert [page["low_stock"][p] for p in sorted(page["low_stock"])] == [(name, float(stock)) for name, stock in low]
    first = con.execute("SELECT name FROM products ORDER BY product_id LIMIT 8").fetchall()
    assert [page["demand_forecast"][p][0] for p in range(1, 9)] == [name for name, in first]


def test_copied_products_bring_their_history_under_new_keys(spark, tmp_path):
    folder, target = data_dir("sf0.001"), str(tmp_path / "copy")
    vendor = 3
    jobs.clone_catalog(spark, folder, vendor_id=vendor, n=4, target=target).count()
    old, new = load_marketplace(spark, folder), load_marketplace(spark, target)
    added = {}
    for name, key in (("products", "product_id"), ("purchases", "order_id"), ("reviews", "review_id")):
        last = old.table(name).agg(F.max(key)).first()[0]
        added[name] = new.table(name).where(F.col(key) > last)
        assert new.table(name).where(F.col(key) <= last).exceptAll(old.table(name)).isEmpty()
        assert added[name].select(key).distinct().count() == added[name].count() == new.table(name).count() - old.table(name).count()
    assert [r.vendor_id for r in added["products"].collect()] == [vendor] * 4
    # Copies keep their description of the goods, by which their originals are found.
    goods = ["name", "category", "description", "price"]
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in goods]
    pairs = old.products.alias("o").join(added["products"].alias("n"), same).select(
        F.col("o.product_id").alias("original"), F.col("n.product_id").alias("copy"))
    assert pairs.select("copy").distinct().count() == 4
    sold = lambda m, key: m.order_lines.join(pairs, F.col("product_id") == F.col(key)).select("copy", "quantity", "price_per_unit")
    assert sold(old, "original").exceptAll(sold(new, "copy")).isEmpty()
    assert sold(new, "copy").exceptAll(sold(old, "original")).isEmpty()
    totals = new.order_lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price_per_unit")).alias("_sum"))
    assert added["purchases"].join(totals, "order_id", "left").where("_sum IS NULL OR abs(_sum - total_amount) > 0.01").isEmpty()


def test_deleted_products_leave_the_table_and_nothing_else_does(spark, tmp_path):
    folder, target = data_dir("sf0.001"), str(tmp_path / "less")
    old = load_marketplace(spark, folder)
    ids = old.products.select("product_id").orderBy("product_id").limit(3)
    gone = [r.product_id for r in ids.collect()]
    jobs.delete_products(spark, folder, ids, target=target).count()
    new = load_marketplace(spark, target)
    left = old.products.where(~F.col("product_id").isin(gone))
    assert new.products.exceptAll(left).isEmpty() and left.exceptAll(new.products).isEmpty()
    assert new.order_lines.count() == old.order_lines.count()


def test_deleted_vendors_lose_account_and_seller_row(spark, tmp_path):
    folder, target = data_dir("sf0.001"), str(tmp_path / "fewer")
    old = load_marketplace(spark, folder)
    seller = old.sellers.where("user_id IS NOT NULL").orderBy("vendor_id").first()
    email = old.users.where(F.col("user_id") == seller.user_id).select("email")
    jobs.delete_vendors(spark, folder, email, target=target).count()
    new = load_marketplace(spark, target)
    assert new.users.join(email, "email", "left_semi").isEmpty()
    assert new.users.count() == old.users.join(email, "email", "left_anti").count()
    assert new.sellers.count() < old.sellers.count()


def test_estimated_tiers_lie_near_the_exact_quantiles(spark):
    folder = data_dir("sf0.01")
    rows = jobs.approx_clv_tiers(spark, folder).collect()
    buyers = {c for c, in duck(folder).execute(f"SELECT DISTINCT customer_id FROM purchases WHERE {VALID}").fetchall()}
    values = sorted(r.clv for r in rows if r.customer_id in buyers)
    low, high = rows[0].q20, rows[0].q80
    for threshold, share in ((low, 0.2), (high, 0.8)):
        first, last = bisect.bisect_left(values, threshold), bisect.bisect_right(values, threshold)
        assert first - 0.01 * len(values) <= share * (len(values) - 1) <= last + 0.01 * len(values)
    for r in rows:
        tier = "Low Value" if r.customer_id not in buyers or r.clv < low else "Medium Value" if r.clv < high else "High Value"
        assert r.clv_tier == tier


def test_estimated_buyers_per_month_are_close_and_small_months_exact(spark):
    for name in ("sf0.001", "sf0.1"):
        folder = data_dir(name)
        exact = dict(duck(folder).execute(
            f"SELECT strftime(created_at, '%Y-%m'), COUNT(DISTINCT customer_id) FROM purchases WHERE {VALID} GROUP BY 1").fetchall())
        found = {r.month: r.buyers for r in jobs.approx_monthly_buyers(spark, folder).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[month] - n) <= (0.05 * n if n >= 100 else 0) for month, n in exact.items())

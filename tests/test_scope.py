"""Vendor scoping and sign-in rules on made-up rows (test input, not real accounts)."""

import datetime as dt

import pytest

from marketlens.operators import scope
from marketlens.sources.tables import SCHEMAS, Marketplace

D = dt.datetime(2026, 5, 5, 10, 0, 0)


def _m(spark, **rows):
    return Marketplace(tables={n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def test_shared_order_shows_only_the_vendors_own_lines(spark):
    m = _m(
        spark,
        products=[(1, 0, "Toys", "A", None, 5.0, 1, 5, "Active"), (2, 9, "Toys", "B", None, 7.0, 1, 5, "Active")],
        purchases=[(100, 1, 99.0, "Shipped", D, "UPI"), (101, 2, 7.0, None, D, None)],
        order_lines=[(100, 1, 0, 2, 5.0), (100, 1, 0, 2, 5.0), (100, 2, 9, 1, 7.0), (101, 2, 9, 1, 7.0),
                     (100, 3, 0, 1, 1.0)],
    )
    got = {r.order_id: (r.line_count, r.total_amount) for r in scope.scoped_orders(m, 0).collect()}
    assert got == {100: (2, 20.0)}  # vendor 0 is a real vendor; product 3 is deleted, order 101 is not its own
    with pytest.raises(ValueError):
        scope.scoped_orders(m, None)


def test_vendor_accounts_blocked_only_while_pending_or_suspended(spark):
    m = _m(
        spark,
        users=[(1, "a@x.test", "admin"), (2, "b@x.test", "vendor"), (3, "c@x.test", "vendor"),
               (4, "d@x.test", "vendor"), (5, "e@x.test", "customer"), (6, "f@x.test", "Vendor")],
        sellers=[(7, 2, "S", None, None, None, None, None, None, 10.0, "Suspended"),
                 (3, 2, "T", None, None, None, None, None, None, 10.0, "Active"),
                 (8, 3, "U", None, None, None, None, None, None, 10.0, "pending"),
                 (9, 6, "V", None, None, None, None, None, None, 10.0, "Pending")],
    )
    got = {r.user_id: (r.vendor_id, r.allowed) for r in scope.account_access(m).collect()}
    assert got == {1: (None, True), 2: (3, True), 3: (8, True), 4: (None, True), 5: (None, True), 6: (None, True)}


def test_profile_by_login_account_takes_the_lowest_vendor_id(spark):
    sellers = [(7, 2, "S", "O", None, None, None, None, "N", 12.5, "Active"),
               (3, 2, "T", "P", None, None, None, None, "M", None, "Pending")]
    m = _m(spark, sellers=sellers)
    r = scope.vendor_profile(m, vendor_id=None, user_id=2).collect()
    assert [(x.vendor_id, x.city, x.commission_percentage) for x in r] == [(3, None, None)]
    assert scope.vendor_profile(m, vendor_id=None, user_id=99).count() == 0
    no_city = Marketplace(tables={"sellers": m.sellers.drop("city", "commission_percentage")})
    r = scope.vendor_profile(no_city, vendor_id=7).first()
    assert (r.city, r.commission_percentage) == ("Unknown", 10.0)

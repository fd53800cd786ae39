"""Dispatch, lanes, payment shares, landed payments and addresses, against SQL and worked answers."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderlens.operators import addresses, allocation, logistics
from orderlens.plans import queries
from orderlens.schemas import CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS
from tests.oracle import assert_matches_sql

MATCHED = [
    ("seller_dispatch_delays", logistics.SELLER_DISPATCH_DELAYS_SQL),
    ("shipping_lanes", logistics.SHIPPING_LANES_SQL),
    ("payment_allocation_to_items", allocation.PAYMENT_ALLOCATION_TO_ITEMS_SQL),
    ("landed_payment_reconciliation", allocation.LANDED_PAYMENT_RECONCILIATION_SQL),
    ("person_address_history", addresses.PERSON_ADDRESS_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", MATCHED)
def test_matches_sql(spark, odd, sf01, name, sql):
    for folder in (odd, sf01):
        assert_matches_sql(getattr(queries, name)(spark, folder), sql, folder)


def test_payments_are_shared_to_the_last_unit(spark):
    line = lambda order, number, price: (order, number, "p", "s", None, Decimal(price), None)
    lines = [line("thirds", n, 5) for n in (1, 2, 3)] + [line("free", 1, 0), line("free", 2, 0), line("unpaid", 1, 9)]
    paid = [("thirds", 1, "card", 1, Decimal(10)), ("free", 1, "card", 1, Decimal(3)), ("empty", 1, "card", 1, Decimal(7))]
    items = spark.createDataFrame(lines + lines[:1], ORDER_ITEMS)
    shares = allocation.payment_allocation_to_items(items, spark.createDataFrame(paid, ORDER_PAYMENTS))
    assert {(x.order_id, x.order_item_id): str(x.paid_share) for x in shares.collect()} == {
        ("thirds", 1): "3.33333",
        ("thirds", 2): "3.33334",
        ("thirds", 3): "3.33333",
        ("free", 1): "1.50000",
        ("free", 2): "1.50000",
        ("unpaid", 1): "0.00000",
        ("empty", None): "7.00000",
    }


def test_coming_back_is_a_new_stay(spark):
    # Made-up people; the second spelling of a city is no move, and c5 was never used.
    cities = ["São Paulo", " sao  paulo", "Recife", "São Paulo", "Recife"]
    people = [(f"c{i}", "ana", None, city, "SP") for i, city in enumerate(cities, 1)]
    days = [datetime(2020, 1, 1), datetime(2020, 1, 9), datetime(2020, 1, 20), datetime(2020, 3, 1)]
    orders = [(f"o{i}", f"c{i}", "created", day, None, None, None, None) for i, day in enumerate(days, 1)]
    stays = addresses.person_address_history(
        spark.createDataFrame(people, CUSTOMERS), spark.createDataFrame(orders, ORDER_HEADERS)
    )
    assert [tuple(x)[1:] for x in stays.orderBy("stay_no").collect()] == [
        (1, "sao paulo", "SP", days[0], days[2], 2),
        (2, "recife", "SP", days[2], days[3], 1),
        (3, "sao paulo", "SP", days[3], None, 1),
    ]

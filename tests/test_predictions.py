"""Delivery models find a relation planted in made-up orders and score every order they should."""

from orderlens.operators import predictions
from orderlens.plans import queries

COLUMNS = (
    "order_id string, customer_state string, category string, weight_kg double, freight double, promised_days double, "
    "item_lines double, purchase_month string, handling_days double, days_after_limit double, "
    "delivery_days double, late boolean"
)


def made_up_orders(spark):
    """Far states take ten days more, and heavy parcels a day per kilogram; every tenth order is in transit."""
    rows = []
    for i in range(2000):
        state, weight = ("near", "far")[i % 2], float(i // 2 % 7)
        days = 5.0 + 10 * (state == "far") + weight + i // 14 % 3
        known = (days, days > 15) if i % 10 else (None, None)
        rows.append((f"o{i}", state, None if i % 3 else "toys", weight, None, 15.0, 1.0, "01", 2.0, None, *known))
    return spark.createDataFrame(rows, COLUMNS)


def test_late_orders_get_higher_probabilities(spark):
    scores = predictions.late_delivery_scores(made_up_orders(spark)).collect()
    assert sum(x.late is None for x in scores) == 200
    late, punctual = ([x.late_probability for x in scores if x.late is kind] for kind in (True, False))
    ranked = sum(a > b for a in late for b in punctual) / (len(late) * len(punctual))
    assert ranked > 0.95


def test_expected_days_beat_the_mean(spark):
    scores = predictions.delivery_day_estimates(made_up_orders(spark)).collect()
    held_out = [x for x in scores if x.delivery_days is not None]
    mean = sum(x.delivery_days for x in held_out) / len(held_out)
    error = sum((x.delivery_days - x.expected_days) ** 2 for x in held_out)
    assert error < 0.1 * sum((x.delivery_days - mean) ** 2 for x in held_out)


def test_every_order_in_transit_is_scored(spark, odd):
    scores = queries.late_delivery_classifier(spark, odd)
    orders = spark.read.parquet(f"{odd}/order_headers.parquet")
    assert scores.where("late_probability is null or late_probability not between 0 and 1").isEmpty()
    assert scores.count() == scores.select("order_id").distinct().count()
    assert scores.where("late is null").join(orders.where("order_status = 'shipped'"), "order_id", "left_anti").isEmpty()


def test_nothing_to_learn_from(spark):
    none_delivered = made_up_orders(spark).where("late is null")
    assert predictions.late_delivery_scores(none_delivered).where("late_probability is null").count() == 200
    assert predictions.delivery_day_estimates(none_delivered.limit(0)).isEmpty()

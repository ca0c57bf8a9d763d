"""Similar names, influence and activity against direct computations."""

import datetime as dt
import os
import random

import numpy as np
import pytest

import helpers
from bazaar import schemas
from bazaar.operators import baskets, cities
from bazaar.sources import activity
from bazaar.tables import Tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_of_every_length(spark):
    random.seed(4)
    names = {"a", "b", "ab", "abc", "xyz", "øre", "øresund"}
    for size in (3, 8, 28, 29, 30, 31, 32, 33, 60, 400):
        name = "".join(random.choices("abcde", k=size))
        for _ in range(12):  # changed in one to three places
            letters = list(name)
            for _ in range(random.randint(1, 3)):
                at = random.randrange(len(letters))
                letters[at : at + random.randint(0, 1)] = random.choices("abcdeø", k=random.randint(0, 1))
            names.add("".join(letters))
    names = sorted(filter(None, names))
    rows = [(str(k), None, None, name, state) for k, (name, state) in enumerate((n, s) for n in names for s in ("SP", None))]
    none = {field: spark.createDataFrame([], schema) for field, schema in (("sellers", schemas.SELLERS), ("geolocation", schemas.GEOLOCATION))}
    t = Tables(session=spark, customers=spark.createDataFrame(rows, schemas.CUSTOMERS), **none)
    found = {(r.state, r.city_key, r.other_city_key): r.edits for r in cities.similar_city_names(t).collect()}
    near = {(a, b): distance(a, b) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2}
    assert found == {(state, *pair): n for pair, n in near.items() if n <= 2 for state in ("SP", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_influence_solves_its_equations(spark, folder):
    t = Tables.load(spark, helpers.data_dir(folder))
    found = baskets.product_influence(t).toPandas()
    links = baskets.both_ways(baskets.joint_purchases(baskets.baskets(t))).toPandas()
    place, size = {product: k for k, product in enumerate(found.product_id)}, len(found)
    weights = np.zeros((size, size))
    weights[links.a.map(place), links.b.map(place)] = links.persons_both
    total = weights.sum(axis=0)
    passed = np.where(total > 0, weights / np.maximum(total, 1), 1 / size)
    expected = np.linalg.solve(np.eye(size) - 0.85 * passed, np.full(size, 0.15 / size))
    assert size == t.products.count() and found.influence.is_monotonic_decreasing
    assert np.abs(found.influence / expected - 1).max() < 1e-6
    assert list(found.linked_products) == list((weights > 0).sum(axis=1))


def test_activity_of_any_period(spark, tmp_path):
    folder = helpers.data_dir("sf0.01")
    days = [(dt.date(2022, 3, 5), dt.date(2022, 3, 9)), (dt.date(2022, 3, 5), dt.date(2023, 1, 31)), (dt.date(1999, 1, 1), dt.date(1999, 2, 2)), (dt.date(2022, 2, 1), dt.date(2022, 1, 1))]
    periods = activity.runs_of_quarters(2021, 11, ("all", "RJ,SP"))[::7] + [(*pair, states) for pair in days for states in ("all", "SP")]
    found = activity.active_customers_any_period(Tables.load(spark, folder), str(tmp_path), periods).collect()
    assert len(found) == len(periods) and len(activity.runs_of_quarters(2021, 11, ("all",))) == 66
    con = helpers.duck(folder)
    for first, last, states, number in found:
        exact = con.execute(
            "SELECT count(DISTINCT customer_unique_id) FROM market_orders JOIN customers USING (customer_id)"
            " WHERE order_id IN (SELECT order_id FROM order_items) AND CAST(order_purchase_timestamp AS DATE) BETWEEN ? AND ?"
            " AND (? = 'all' OR customer_state IN (SELECT unnest(string_split(?, ','))))",
            [first, last, states, states],
        ).fetchone()[0]
        assert number == pytest.approx(exact, rel=0.05)
    # The store answers without the tables.
    assert os.listdir(tmp_path) and activity.active_customers(spark, str(tmp_path), periods).count() == len(periods)

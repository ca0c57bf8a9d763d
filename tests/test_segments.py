"""Customer segments: right figures, and everyone in the segment whose mean is nearest."""

import numpy as np
import pytest

import helpers
from bazaar.models.segments import BUYER_FIGURES_SQL, FIGURES, buyer_figures, customer_segments
from bazaar.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_everyone_is_nearest_to_their_own_segment(spark, name):
    folder = helpers.data_dir(name)
    found = customer_segments(Tables.load(spark, folder))
    helpers.assert_same(found.drop("segment"), folder, BUYER_FIGURES_SQL)
    rows = found.toPandas()
    x = np.log1p(rows[FIGURES].astype(float).clip(lower=0).to_numpy())
    deviation = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    segment = rows.segment.to_numpy()
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.stack([x[segment == number].mean(axis=0) for number in range(1, 6)])
    distance = np.linalg.norm(x[:, None] - centres, axis=2)
    assert (distance[np.arange(len(x)), segment - 1] <= distance.min(axis=1) + 0.01).all()
    spent = rows.assign(spent=rows.spent.astype(float)).groupby("segment").spent.mean()
    assert spent.is_monotonic_decreasing
    assert (rows.groupby(FIGURES).segment.nunique() == 1).all()


@pytest.mark.parametrize("buyers", [0, 1, 3])
def test_few_buyers_are_a_segment_each(spark, buyers):
    tables = Tables.load(spark, helpers.data_dir("sf0.001"))
    ids = [row[0] for row in buyer_figures(tables).orderBy("spent").limit(buyers).collect()]
    some = tables.customers.where(tables.customers.customer_unique_id.isin(ids))
    few = Tables(customers=some, orders=tables.orders, items_raw=tables.items_raw)
    found = customer_segments(few).collect()
    assert sorted(row.segment for row in found) == list(range(1, buyers + 1))
    assert [row.spent for row in sorted(found, key=lambda row: row.segment)] == sorted((row.spent for row in found), reverse=True)

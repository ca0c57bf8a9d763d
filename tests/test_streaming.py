"""Streaming results equal their batch counterparts after files arrive in parts, with a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

import helpers
from bazaar.operators import kpis, reviews
from bazaar.streaming import results as R

TABLES = ["market_orders", "order_items", "order_payments", "order_reviews"]


def _land(landing, folder, part, parts):
    """Copies slice ``part`` of ``parts`` of each streamed table into ``landing`` as a new file.

    Items and payments are sliced from the end so children can arrive
    before their orders.
    """
    for table in TABLES:
        data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
        n = data.num_rows
        lo, hi = n * part // parts, n * (part + 1) // parts
        if table in ("order_items", "order_payments"):
            lo, hi = n - hi, n - lo
        pq.write_table(data.slice(lo, hi - lo), os.path.join(landing, f"{table}-{part:03d}.parquet"))


@pytest.fixture(scope="module")
def streamed(spark):
    """Runs every streaming job twice: after 2 of 5 parts arrived, and again after the rest."""
    folder = helpers.data_dir("odd")
    landing = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-streams-", dir="/tmp")
    jobs = {
        "orders_per_month": lambda: R.stream_orders_per_month(spark, landing, root, max_files=1),
        "payments": lambda: R.stream_payments_distribution(spark, landing, root, max_files=1),
        "revenue": lambda: R.stream_revenue_by_state(spark, landing, folder, root, max_files=1),
        "reviews": lambda: R.stream_reviews_upsert(spark, landing, root, max_files=1),
        "orders_curated": lambda: R.stream_orders_curated_upsert(spark, landing, root, max_files=1),
    }
    for part in range(2):
        _land(landing, folder, part, 5)
    partial = {name: job().count() for name, job in jobs.items()}
    for part in range(2, 5):
        _land(landing, folder, part, 5)
    final = {name: job() for name, job in jobs.items()}
    return folder, partial, final


@pytest.mark.parametrize(
    "name,sql",
    [
        ("orders_per_month", kpis.ORDERS_PER_MONTH_SQL),
        ("payments", kpis.PAYMENTS_DISTRIBUTION_SQL),
        ("revenue", kpis.REVENUE_BY_STATE_SQL),
        ("reviews", reviews.DEDUPE_REVIEWS_SQL),
    ],
)
def test_stream_equals_batch_after_restart(streamed, name, sql):
    folder, partial, final = streamed
    assert partial[name] > 0
    helpers.assert_same(final[name], folder, sql)

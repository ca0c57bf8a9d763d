"""bazaar: marketplace analytics as Spark jobs.

KPIs, feature tables, geographic layers, data-quality reports, model
training and streaming maintenance over the nine tables of an online
marketplace (customers, orders, items, payments, reviews, products,
sellers, geolocation, category translation), all with the DataFrame API,
Structured Streaming and MLlib.

Layout:

* :mod:`bazaar.schemas`, :mod:`bazaar.tables` - declared schemas and the table bundle.
* :mod:`bazaar.functions` - shared column expressions and distributed helpers.
* :mod:`bazaar.operators` - the queries, one module per subject.
* :mod:`bazaar.models` - training sets, splits, MLlib models and metrics.
* :mod:`bazaar.sources` - loading, publishing and reading back tables.
* :mod:`bazaar.streaming` - streaming counts and keyed upserts.
* :mod:`bazaar.plans` - the named jobs, each a function of (spark, folder).
"""

__all__ = ["schemas", "tables"]

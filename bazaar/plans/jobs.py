"""Named jobs: each is a function of (spark, folder) returning a lazy DataFrame.

``folder`` holds the nine marketplace tables as Parquet
(``folder/<table>.parquet``).  Jobs that depend on a reference date use
:data:`REFERENCE_DATE` so repeated runs give the same rows; the operator
functions take the date as a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (
    baskets, churn, cities, customers, geo, kpis, orders, products, quality, release, reports, retention, reviews, sellers,
)
from bazaar.models import backtest, calibration, prepare, segments, train
from bazaar.plans import catalog
from bazaar.sources import activity, ingest, monthly, publish
from bazaar.streaming import results, stuck_orders
from bazaar.session import run_folder
from bazaar.tables import Tables

REFERENCE_DATE = catalog.REFERENCE_DATE
GRID_CELL_DEG = 0.5
CLUSTER_ZOOMS = (4, 8)
TOP_K = 5


def load(spark: SparkSession, folder: str) -> Tables:
    """The table bundle of ``folder`` (each table read on first use)."""
    return Tables.load(spark, folder)


# --- KPIs ------------------------------------------------------------------------


def customers_all(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table as stored."""
    return kpis.customers_all(load(spark, folder))


def orders_all(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table as stored (wall-clock timestamps)."""
    return kpis.orders_all(load(spark, folder))


def products_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every product id of the catalogue."""
    return kpis.products_all(load(spark, folder))


def customers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer accounts per stored state, NULL its own group, largest first."""
    return kpis.customers_per_state(load(spark, folder))


def customers_who_order_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, distinct existing customers with at least one order that has items."""
    return kpis.customers_who_order_per_state(load(spark, folder))


def customers_orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order customer ids having an order with items (customers not consulted)."""
    return kpis.customers_orders_with_items(load(spark, folder))


def customers_no_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no order, or with at least one order that has no items."""
    return kpis.customers_no_orders(load(spark, folder))


def customers_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per existing customer, ascending; all customers without orders form one (NULL, 0) row."""
    return kpis.customers_order_frequency(load(spark, folder))


def customers_aov(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue divided by distinct purchasing customers (not by orders)."""
    return kpis.customers_aov(load(spark, folder))


def orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase month (wall clock), oldest first; empty months are not filled."""
    return kpis.orders_per_month(load(spark, folder))


def payments_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows per stored payment type, repeats included, largest first."""
    return kpis.payments_distribution(load(spark, folder))


def products_orders_per(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines per catalogued product with sales, largest first."""
    return kpis.products_orders_per(load(spark, folder))


def products_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales per category (English, else original, else 'Unknown'), unsold ones at 0."""
    return kpis.products_top_categories(load(spark, folder))


def revenue_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of item prices, freight excluded; NULL when no item has a price."""
    return kpis.revenue_total(load(spark, folder))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue per existing purchasing customer, largest first."""
    return kpis.revenue_by_customer(load(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue per customer state (NULL its own group), largest first. The flagship KPI."""
    return kpis.revenue_by_state(load(spark, folder))


def revenue_per_capita_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """State revenue divided by that state's purchasing customers; NULL states match each other."""
    return kpis.revenue_per_capita_per_state(load(spark, folder))


def revenue_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue, ordering orders and customers per (state, purchase month)."""
    return kpis.revenue_by_state_month(load(spark, folder))


def category_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales and line counts per (category, purchase month); items need an existing order."""
    return kpis.category_sales_by_month(load(spark, folder))


# --- feature tables ----------------------------------------------------------------


def customers_curated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person with an order; blocks a person lacks stay NULL."""
    return customers.customers_curated(load(spark, folder))


def orders_curated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: customer, durations, basket, payments and flags."""
    return orders.orders_curated(load(spark, folder))


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogued product: English category, weighted means and distinct orders."""
    return products.product_stats(load(spark, folder))


def seller_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller: distinct orders, weighted mean carrier-to-customer days and score."""
    return products.seller_stats(load(spark, folder))


def products_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Product statistics linked to seller statistics through each sold item line."""
    return products.products_curated(load(spark, folder))


def churn_label(spark: SparkSession, folder: str) -> DataFrame:
    """1 for customers whose last order date is more than ``days`` days before ``as_of``."""
    return churn.churn_label(load(spark, folder), REFERENCE_DATE)


def churn_label_at_data_end(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`churn_label`, measured from the latest purchase date over all orders."""
    return churn.churn_label_at_data_end(load(spark, folder))


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """RFM features, state and data-end churn label for existing customers who bought items."""
    return churn.churn_features(load(spark, folder), REFERENCE_DATE)


def customer_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Item spend per (order customer, English category); untranslated categories pool under NULL."""
    return churn.customer_category_spend(load(spark, folder))


def top_k_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` categories with the largest item spend; the NULL pool can rank."""
    return churn.top_k_categories(load(spark, folder), TOP_K)


def top_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer with items in a known product: a zero-filled spend column per top category."""
    return churn.top_category_spend(load(spark, folder), TOP_K)


def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the preferred row per ``review_id``."""
    return reviews.dedupe_reviews(load(spark, folder).reviews_raw)


# --- geography ---------------------------------------------------------------------


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean non-NULL latitude and longitude per zip over the customer-zip points."""
    return geo.zip_centroids(load(spark, folder))


def customers_geo_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer at its zip centroid; unknown zips (or NULL centroid values) give 0."""
    return geo.customers_geo_location(load(spark, folder))


def orders_geo_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of an existing customer at the customer's zip centroid, (0, 0) when unknown."""
    return geo.orders_geo_location(load(spark, folder))


def zip_order_density(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and mean location per customer zip, over points with zip and coordinates."""
    return geo.zip_order_density(geo.orders_geo_location(load(spark, folder)))


def order_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per square cell and intensity relative to the busiest cell."""
    return geo.order_density_grid(geo.orders_geo_location(load(spark, folder)), GRID_CELL_DEG)


def order_point_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, centroid and a single-order label per cell of each zoom level."""
    return geo.order_point_clusters(geo.orders_geo_location(load(spark, folder)), CLUSTER_ZOOMS)


def geolocation_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per zip prefix: points, exact repeats, points outside the box, customer use and city spellings."""
    return geo.geolocation_quality(load(spark, folder))


# --- quality and operational reports -----------------------------------------------


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The nine base-table totals that the KPI checks reconcile against."""
    return quality.control_totals(load(spark, folder))


def curated_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The eight totals that the curated feature tables reconcile against."""
    return quality.curated_control_totals(load(spark, folder))


def validate_query_results(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per rule of each named KPI result: query, check, observed, expected, passed."""
    return quality.validate_query_results(load(spark, folder))


def validate_curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Column lists, control totals, identities, ranges and outlier budgets of the feature tables."""
    return quality.validate_curated_tables(load(spark, folder))


def validate_churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Signs, spend bound, order-value identity, state format, labels and NULLs of the churn features."""
    return quality.validate_churn_features(load(spark, folder), REFERENCE_DATE)


def freight_ratio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of the freight ratio."""
    return reports.freight_ratio_profile(load(spark, folder))


def orphan_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose references lead nowhere and entities lacking children, one row per rule."""
    return reports.orphan_rows_report(load(spark, folder))


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight (NULL amounts count 0)."""
    return reports.order_payment_reconciliation(load(spark, folder))


def late_delivery_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, orders delivered after the estimate, late share and mean delivery days per state."""
    return reports.late_delivery_rate_by_state(load(spark, folder))


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, mean score and share of low (1-2) scores per category of the reviewed orders."""
    return reports.review_score_by_category(load(spark, folder))


def approx_customers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per state (relative deviation ``rsd``)."""
    return reports.approx_customers_per_state(load(spark, folder))


def approx_freight_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of the freight ratio."""
    return reports.approx_freight_ratio_quantiles(load(spark, folder))


def approx_delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Exact order count and approximate median and 90th percentile delivery days per state."""
    return reports.approx_delivery_days_by_state(load(spark, folder))


# --- models ------------------------------------------------------------------------


def churn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, churned, split."""
    return train.churn_train_test_split(load(spark, folder), REFERENCE_DATE)


def delivery_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Unflagged orders with nine zero-filled features and the ``late_delivery`` label."""
    return prepare.delivery_training_set(orders.orders_curated(load(spark, folder)))


def one_hot_state_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_state as indicators learned from the training rows (unseen states give zeros)."""
    return train.one_hot_state_features(load(spark, folder), REFERENCE_DATE)


def validate_churn_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """No NULL/NaN features, 0/1 labels with both classes, row count and width of the scaled train rows."""
    return train.validate_churn_training_set(load(spark, folder), REFERENCE_DATE)


def train_churn_logistic_regression(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trains, saves and reports the churn logistic regression in a new model folder."""
    root = root or run_folder(spark, "models")
    return train.train_churn_logistic_regression(load(spark, folder), root, REFERENCE_DATE)


def train_churn_random_forest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trains, saves and reports the 200-tree churn forest in a new model folder."""
    root = root or run_folder(spark, "models")
    return train.train_churn_random_forest(load(spark, folder), root, REFERENCE_DATE)


def train_delivery_boosted_trees(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trains and reports the 300-tree delivery model in a new model folder."""
    root = root or run_folder(spark, "models")
    return train.train_delivery_boosted_trees(load(spark, folder), root)


def score_churn_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trains the churn logistic regression into a new model folder, then scores with the newest saved model."""
    t = load(spark, folder)
    root = root or run_folder(spark, "models")
    train.train_churn_logistic_regression(t, root, REFERENCE_DATE)
    return train.score_churn_customers(t, root, REFERENCE_DATE)


# --- loading and publishing ------------------------------------------------------


def ingest_base_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the nine tables into a new warehouse folder; one report row per table."""
    return ingest.ingest_base_tables(spark, folder, run_folder(spark, "warehouse"))


def load_geolocation_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the customer-zip geolocation points to a new warehouse folder and returns them."""
    t = load(spark, folder)
    return ingest.load_geolocation_filtered(spark, t.geolocation, t.customers, run_folder(spark, "warehouse"))


def export_all_results(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes every named result under a new export folder; returns the manifest."""
    return publish.export_all(load(spark, folder), root or run_folder(spark, "exports"), catalog.PUBLISHED)


def export_new_results(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes the named results missing under a new export folder (all of them); returns the manifest."""
    return publish.export_new(load(spark, folder), root or run_folder(spark, "exports"), catalog.PUBLISHED)


def revenue_kpi_from_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes revenue_by_state, reads it back with its schema and sums it."""
    root = root or run_folder(spark, "exports")
    publish.export_all(load(spark, folder), root, catalog.PUBLISHED, ["revenue_by_state"])
    return publish.revenue_kpi_from_export(spark, root)


# --- streaming -----------------------------------------------------------------------
# The table folder is the landing folder: its table files are read as
# streams, and results and progress go to a new folder under the shared
# checkpoint folder.


def stream_orders_per_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders per purchase month, kept current as order files arrive (late rows count in their month)."""
    return results.stream_orders_per_month(spark, folder, root or run_folder(spark, "streams"))


def stream_revenue_by_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Item revenue per customer state from streamed item lines joined to the current orders and customers."""
    return results.stream_revenue_by_state(spark, folder, folder, root or run_folder(spark, "streams"))


def stream_payments_distribution(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Payment rows per payment type (repeats included), kept current as payment files arrive."""
    return results.stream_payments_distribution(spark, folder, root or run_folder(spark, "streams"))


def stream_reviews_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One review per review_id, replaced whenever a preferred row for the id arrives."""
    return results.stream_reviews_upsert(spark, folder, root or run_folder(spark, "streams"))


def stream_orders_curated_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The order feature table kept current while orders, items and payments arrive in any interleaving."""
    return results.stream_orders_curated_upsert(spark, folder, root or run_folder(spark, "streams"))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: item revenue, orders, delivered and late orders, late share and mean review score."""
    return reports.seller_scorecard(load(spark, folder))


def repeat_purchase_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase month: persons, persons ordering again within ``days`` days, and their share."""
    return reports.repeat_purchase_by_cohort(load(spark, folder))


def freight_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines, freight and freight-to-price ratio per band of seller-to-customer distance."""
    return reports.freight_by_distance_band(load(spark, folder))


def review_response_hours_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per review score and creation month: reviews, answered reviews and mean hours to the answer."""
    return reports.review_response_hours_by_score(load(spark, folder))


def seller_customer_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue, lines, orders and mean delivery days per (seller state, customer state) pair."""
    return reports.seller_customer_state_flows(load(spark, folder))


def payment_installment_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: paid orders, their shares by instalment plan, and the mean instalment value."""
    return reports.payment_installment_mix_by_state(load(spark, folder))


def category_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category and purchase month: delivered orders and the share delivered after the estimate."""
    return reports.category_delivery_delay(load(spark, folder))


def lifetime_value_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase month: persons and mean item revenue per person within each horizon."""
    return reports.lifetime_value_by_cohort(load(spark, folder))


def seller_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and review month: reviews of orders holding the seller's items, and their mean score."""
    return reports.seller_review_trend(load(spark, folder))


def zip_delivery_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per customer zip and their mean days between delivery and estimate."""
    return geo.zip_delivery_gap(load(spark, folder))


def city_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per city over all tables, however its name is spelled."""
    return cities.city_directory(load(spark, folder))


def review_words_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the reviews, and how much likelier low scores use it than high ones."""
    return reviews.review_words_by_score(load(spark, folder).reviews_raw)


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the five others that most of its buyers also bought."""
    return baskets.also_bought_products(load(spark, folder), TOP_K)


def customer_monthly_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines per month since the first purchase of every customer who bought items."""
    return churn.customer_monthly_frequency(load(spark, folder), REFERENCE_DATE)


def release_feature_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes the clean rows of the four feature tables and sets the others aside; returns the counts."""
    return release.release_feature_tables(load(spark, folder), root or run_folder(spark, "release"), REFERENCE_DATE)


def load_orders_by_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Brings a monthly store of orders and items up to date; returns its log of running totals."""
    return monthly.load_orders_by_month(load(spark, folder), root or run_folder(spark, "monthly"))


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well churn was predictable at the start of each quarter from what was known then."""
    return backtest.churn_backtest(load(spark, folder))


def open_orders_late_risk(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every open order's probability of arriving after its estimated date."""
    return train.open_orders_late_risk(load(spark, folder), root or run_folder(spark, "models"))


def seller_rating_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every item line with the rating that its seller had when it was bought."""
    return sellers.seller_rating_at_purchase(load(spark, folder))


def nearest_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The five sellers nearest to every customer zip prefix."""
    return sellers.nearest_sellers(load(spark, folder), TOP_K)


def time_to_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The share of persons who haven't bought again after each number of days."""
    return retention.time_to_next_purchase(load(spark, folder))


def similar_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of cities of one state whose names are one or two edits apart."""
    return cities.similar_city_names(load(spark, folder))


def active_customers_any_period(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Persons who bought in every run of quarters of 2021 to 2023, in all states and in the two largest."""
    root = root or run_folder(spark, "activity")
    return activity.active_customers_any_period(load(spark, folder), root, activity.runs_of_quarters(2021, 11, ("all", "RJ,SP")))


def product_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's place in the network of joint purchases, largest influence first."""
    return baskets.product_influence(load(spark, folder))


def stuck_orders_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders that stayed too long before approval, dispatch or delivery, from the orders as a stream."""
    return stuck_orders.stuck_orders_stream(spark, folder, root or run_folder(spark, "streams"))


def calibrated_churn_probability(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every customer's churn score, and the probability that matches how many such customers churned."""
    return calibration.calibrated_churn_probability(load(spark, folder), root or run_folder(spark, "models"), REFERENCE_DATE)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer in one of five segments by how recently, how often and for how much they bought."""
    return segments.customer_segments(load(spark, folder))

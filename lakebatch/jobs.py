"""Batch jobs over a folder of Parquet tables: ``job(spark, root) -> DataFrame``.

``root`` holds one ``<table>.parquet`` per table (``activity_events``, ``landed_files``,
``retail_orders``, ``order_items``, ``products``, ``categories``, ``departments``,
``customers``). Each job reads only the tables it needs; column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakebatch.plans import activity, graphs, maintainers, mining, quality, retail
from lakebatch.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_events")


def events_per_type_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.events_per_type_per_day(_lines(spark, root))


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_event_counts(_lines(spark, root))


def top_repos_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_repos_per_day(_lines(spark, root))


def distinct_actors_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_actors_per_day(_lines(spark, root))


def latest_event_per_repo(spark: SparkSession, root: str) -> DataFrame:
    return activity.latest_event_per_repo(_lines(spark, root))


def push_commit_totals(spark: SparkSession, root: str) -> DataFrame:
    return activity.push_commit_totals(_lines(spark, root))


def pull_request_durations(spark: SparkSession, root: str) -> DataFrame:
    return activity.pull_request_durations(_lines(spark, root))


def top_actors_per_repo(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_actors_per_repo(_lines(spark, root))


def bot_activity_share(spark: SparkSession, root: str) -> DataFrame:
    return activity.bot_activity_share(_lines(spark, root))


def event_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return activity.event_type_pivot(_lines(spark, root))


def events_rollup_date_type(spark: SparkSession, root: str) -> DataFrame:
    return activity.events_rollup_date_type(_lines(spark, root))


def actor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.actor_sessions(_lines(spark, root))


def repo_star_trend(spark: SparkSession, root: str) -> DataFrame:
    return activity.repo_star_trend(_lines(spark, root))


def rolling_active_actors(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_active_actors(_lines(spark, root))


def actor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return activity.actor_retention_cohorts(_lines(spark, root))


def repo_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return activity.repo_first_last_seen(_lines(spark, root))


def new_repos_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_repos_per_day(_lines(spark, root))


def flatten_push_commits(spark: SparkSession, root: str) -> DataFrame:
    return activity.flatten_push_commits(_lines(spark, root))


def commit_authors_per_repo(spark: SparkSession, root: str) -> DataFrame:
    return activity.commit_authors_per_repo(_lines(spark, root))


# --- retail -----------------------------------------------------------------------------------

RETAIL_TABLES = ["departments", "categories", "products", "customers", "retail_orders", "order_items"]


def _retail(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def daily_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return retail.daily_category_revenue(
        *_retail(spark, root, "retail_orders", "order_items", "products", "categories", "departments")
    )


def department_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return retail.department_revenue_rollup(
        *_retail(spark, root, "retail_orders", "order_items", "products", "categories")
    )


def top_products_per_day(spark: SparkSession, root: str) -> DataFrame:
    return retail.top_products_per_day(*_retail(spark, root, "retail_orders", "order_items", "products"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return retail.customer_lifetime_value(*_retail(spark, root, "retail_orders", "order_items"))


def monthly_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return retail.monthly_revenue_running_total(*_retail(spark, root, "retail_orders", "order_items"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return retail.customer_rfm_scores(*_retail(spark, root, "retail_orders", "order_items"))


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return retail.order_status_distribution(*_retail(spark, root, "retail_orders"))


def state_revenue(spark: SparkSession, root: str) -> DataFrame:
    return retail.state_revenue(*_retail(spark, root, "retail_orders", "order_items", "customers"))


def duplicate_customers_by_email(spark: SparkSession, root: str) -> DataFrame:
    return retail.duplicate_customers_by_email(*_retail(spark, root, "customers"))


def product_revenue_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return retail.product_revenue_rank_in_category(*_retail(spark, root, "order_items", "products"))


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    return retail.orders_without_items(*_retail(spark, root, "retail_orders", "order_items"))


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    return retail.orphan_order_items(*_retail(spark, root, "retail_orders", "order_items"))


def subtotal_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return retail.subtotal_mismatches(*_retail(spark, root, "order_items"))


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return retail.duplicate_orders(*_retail(spark, root, "retail_orders"))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return retail.approx_revenue_quantiles(*_retail(spark, root, "retail_orders", "order_items"))


def order_sample_by_status(spark: SparkSession, root: str) -> DataFrame:
    return retail.order_sample_by_status(*_retail(spark, root, "retail_orders"))


def check_retail_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(dict(zip(RETAIL_TABLES, _retail(spark, root, *RETAIL_TABLES))))


def catalog_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(dict(zip(RETAIL_TABLES, _retail(spark, root, *RETAIL_TABLES))))


# --- activity: late lines, sketches, graphs ---------------------------------------------------


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_events(_lines(spark, root))


def approx_distinct_actors_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_distinct_actors_per_day(_lines(spark, root))


def approx_push_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_push_size_quantiles(_lines(spark, root))


def heavy_hitter_repos(spark: SparkSession, root: str) -> DataFrame:
    return activity.heavy_hitter_repos(_lines(spark, root))


def contributor_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.contributor_components(_lines(spark, root))


def related_repos(spark: SparkSession, root: str) -> DataFrame:
    return graphs.related_repos(_lines(spark, root))


def fork_lineage_roots(spark: SparkSession, root: str) -> DataFrame:
    return graphs.fork_lineage_roots(_lines(spark, root))


def repo_fork_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.repo_fork_pagerank(_lines(spark, root))


# --- retail: mining and models ----------------------------------------------------------------


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return mining.frequent_product_sets(read_table(spark, root, "order_items"))


def basket_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return mining.basket_pairs(read_table(spark, root, "order_items"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return mining.customer_segments(*_retail(spark, root, "retail_orders", "order_items"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_recommendations(*_retail(spark, root, "retail_orders", "order_items", "products"))


def repo_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return maintainers.repo_scorecard(_lines(spark, root))


def open_items_per_day(spark: SparkSession, root: str) -> DataFrame:
    return maintainers.open_items_per_day(_lines(spark, root))


def release_notes(spark: SparkSession, root: str) -> DataFrame:
    return maintainers.release_notes(_lines(spark, root))

"""Tests for model accuracy on the holdout year and correctness on edge-case input."""

import random
from collections import Counter, defaultdict
from math import isfinite, prod
from statistics import fmean

import numpy as np
import pytest

from tests.support.compare import row_multiset, sql
from tests.support.shops import add_file, make_valid_shop
from tillhouse.models import baskets
from tillhouse.models.categories import classify_product_category
from tillhouse.models.customer_groups import cluster_customers
from tillhouse.models.demand import forecast_monthly_demand
from tillhouse.models.line_loss import predict_line_loss
from tillhouse.models.recommendations import PRIOR_PURCHASES, recommend_products
from tillhouse.models.shipping_days import predict_days_to_ship

SINGLE_ORDERS = "(FROM wh_order QUALIFY count(*) OVER (PARTITION BY order_id) = 1)"


def frequent_sets_by_intersection(
    source: str, min_count: int, one_in: int = 2000
) -> list[tuple]:
    orders_by_product = defaultdict(set)
    for order_id, product_id in sql(
        source, "SELECT order_id, product_id FROM lines WHERE sales > 0"
    ):
        if order_id is not None and product_id is not None:
            orders_by_product[product_id].add(order_id)
    all_orders = set().union(*orders_by_product.values())
    order_count, itemsets = len(all_orders), []

    def extend_itemset(itemset, orders, candidates):
        frequent = [
            p
            for p in candidates
            if len(orders & orders_by_product[p])
            >= max(min_count, order_count / one_in)
        ]
        for position, product_id in enumerate(frequent, 1):
            extend_itemset(
                [*itemset, product_id],
                orders & orders_by_product[product_id],
                frequent[position:],
            )
        if len(itemset) > 1:
            lift = (
                len(orders)
                / order_count
                / prod(len(orders_by_product[item]) / order_count for item in itemset)
            )
            itemsets.append((itemset, len(itemset), len(orders), pytest.approx(lift)))

    extend_itemset([], all_orders, sorted(orders_by_product))
    return sorted(itemsets, key=lambda row: row[0])


def purchases(source: str, date_operator: str) -> dict[str, set]:
    query = f"SELECT customer_id, list(product_id) FROM view_rows WHERE order_date {date_operator} '2024-01-01' GROUP BY ALL"
    return {customer: set(products) for customer, products in sql(source, query)}


def test_frequent_itemsets_match_set_intersection_reference(spark, source):
    assert sorted(
        baskets.frequent_product_sets(spark, source, 4).collect()
    ) == frequent_sets_by_intersection(source, 4)


def test_itemset_counts_are_exact_when_an_order_contains_every_product(
    spark, make_source
):
    rng = random.Random(4)
    order_items = [
        range(3000),
        range(0, 3000, 2),
        *([n] for n in range(3000) for _ in range(5)),
    ]
    order_items += [rng.sample(range(12), 3) for _ in range(120)]
    pairs = [
        (f"order-{n}", f"product-{product}")
        for n, products in enumerate(order_items)
        for product in products
    ]
    source = make_source(
        wh_order_product=[(n, *pair, 1, "1", "0") for n, pair in enumerate(pairs)]
    )
    itemsets_df = baskets.frequent_product_sets(
        spark, source, min_baskets=6, one_in=10**6
    )
    assert sorted(itemsets_df.collect()) == frequent_sets_by_intersection(
        source, 6, one_in=10**6
    )


def test_loss_scores_cover_every_dated_line(spark, source):
    scored = predict_line_loss(spark, source).collect()
    expected = sql(
        source,
        """SELECT order_product_id, profit < 0 FROM lines
           JOIN (SELECT order_id FROM wh_order GROUP BY ALL HAVING min(order_date) >= '2024-01-01') USING (order_id)
           WHERE sales > 0 AND profit IS NOT NULL""",
    )
    assert row_multiset(row[:2] for row in scored) == row_multiset(expected)
    assert all(0 <= row.loss_probability <= 1 for row in scored)


def test_loss_model_auc_exceeds_threshold(spark, sample):
    scored = predict_line_loss(spark, sample).toPandas()
    positives = scored.is_loss.sum()
    negatives = (~scored.is_loss).sum()
    u_statistic = (
        scored.loss_probability.rank()[scored.is_loss].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.85


def test_shipping_predictions_cover_every_order_with_a_unique_id(spark, source):
    predictions = predict_days_to_ship(spark, source).collect()
    expected = sql(
        source,
        f"""SELECT order_id, CASE WHEN ship_date >= order_date THEN ship_date - order_date END
            FROM {SINGLE_ORDERS} WHERE order_date >= '2024-01-01'""",
    )
    assert row_multiset(row[:2] for row in predictions) == row_multiset(expected)
    assert all(
        isfinite(row.predicted_days) and row.predicted_days >= 0 for row in predictions
    )


def test_shipping_predictions_require_only_orders_and_geography(spark, tmp_path):
    for dataset in ("wh_order", "wh_customer", "wh_city", "wh_state"):
        add_file(tmp_path, dataset, make_valid_shop()[dataset])
    assert predict_days_to_ship(spark, str(tmp_path)).count() == 2


def test_shipping_predictions_beat_median_baseline(spark, sample):
    ((median,),) = sql(
        sample,
        f"""SELECT median(ship_date - order_date) FROM {SINGLE_ORDERS}
            WHERE order_date < '2024-01-01' AND ship_date >= order_date""",
    )
    shipped = predict_days_to_ship(spark, sample).dropna().collect()
    mae = fmean(abs(row.predicted_days - row.actual_days) for row in shipped)
    assert mae < 0.6 * fmean(abs(median - row.actual_days) for row in shipped)


def test_unknown_names_get_most_frequent_feed_category_and_valid_prediction(
    spark, source
):
    predictions = classify_product_category(spark, source).collect()
    expected = sql(
        source,
        """SELECT product_name, first(category ORDER BY n DESC, category) FILTER (trim(category, ' ') <> '')
           FROM (SELECT product_name, category, count(*) AS n FROM sales_feed GROUP BY ALL)
           ANTI JOIN wh_product USING (product_name) WHERE trim(product_name, ' ') <> '' GROUP BY ALL""",
    )
    assert row_multiset(row[:2] for row in predictions) == row_multiset(expected)
    assert {(row.predicted_category,) for row in predictions} <= set(
        sql(source, "SELECT category_name FROM categories")
    )


def test_most_predicted_categories_match_feed(spark, sample):
    known_categories = {
        name for (name,) in sql(sample, "SELECT category_name FROM categories")
    }
    predictions = [
        row
        for row in classify_product_category(spark, sample).collect()
        if row.feed_category in known_categories
    ]
    assert (
        fmean(row.predicted_category == row.feed_category for row in predictions) > 0.7
    )


def test_every_category_with_history_gets_twelve_forecasts(spark, source):
    forecasts = forecast_monthly_demand(spark, source).collect()
    expected = sql(
        source,
        """SELECT category_name, make_date(2024, month, 1) AS first_day,
                  coalesce(sum(quantity) FILTER (date_trunc('month', order_date) = make_date(2024, month, 1)), 0)
           FROM (SELECT *, unnest(range(1, 13)) AS month FROM view_rows WHERE quantity > 0)
           GROUP BY category_name, first_day HAVING min(order_date) < '2024-01-01'""",
    )
    assert row_multiset(row[:3] for row in forecasts) == row_multiset(expected)
    assert all(
        isfinite(row.forecast_quantity) and row.forecast_quantity >= 0
        for row in forecasts
    )


def test_forecasts_beat_prior_year_monthly_average(spark, sample):
    query = """SELECT category_name, sum(quantity) FROM view_rows
                   WHERE quantity > 0 AND year(order_date) = 2023 GROUP BY ALL"""
    baseline = {category: units / 12 for category, units in sql(sample, query)}
    forecasts = forecast_monthly_demand(spark, sample).collect()
    error = sum(abs(row.forecast_quantity - row.actual_quantity) for row in forecasts)
    assert error < 0.75 * sum(
        abs(baseline.get(row.category_name, 0) - row.actual_quantity)
        for row in forecasts
    )


def test_every_buyer_is_assigned_to_a_cluster(spark, source):
    customers = cluster_customers(spark, source).collect()
    expected = sql(
        source,
        """SELECT customer_id, DATE '2024-12-31' - max(order_date), count(DISTINCT order_id), sum(sales)
           FROM view_rows WHERE order_date IS NOT NULL GROUP BY ALL""",
    )
    assert row_multiset(row[:4] for row in customers) == row_multiset(expected)
    assert all(0 <= row.cluster_no < 5 for row in customers)


def test_clusters_explain_most_of_the_variance(spark, sample):
    customers = cluster_customers(spark, sample).toPandas()
    log_sales = np.log1p(customers.total_sales.astype(float))
    features = np.c_[customers.recency_days, np.log(customers.order_count), log_sales]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[customers.cluster_no == cluster_no] for cluster_no in range(5)]
    assert (
        sum(((points - points.mean(axis=0)) ** 2).sum() for points in clusters)
        < 0.3 * (features**2).sum()
    )


def test_recommends_up_to_ten_unpurchased_products_per_past_buyer(spark, source):
    purchased = purchases(source, "<")
    catalogue = set().union(*purchased.values())
    recommendations = defaultdict(list)
    for customer, rank, product in sorted(recommend_products(spark, source).collect()):
        recommendations[customer].append(product)
        assert (
            rank == len(recommendations[customer])
            and product in catalogue - purchased[customer]
        )
    assert all(
        len(set(recommendations[customer]))
        == min(10, len(catalogue - purchased[customer]))
        for customer in purchased
    )


def test_recommendations_match_brute_force_scoring(spark, sample):
    history = sql(
        sample,
        """SELECT customer_id, product_id, min(sub_category_id), count(*) FROM view_rows
           WHERE order_date < '2024-01-01' GROUP BY ALL""",
    )
    buyer_counts = Counter(row[1:3] for row in history)
    sub_category_totals = Counter(row[2] for row in history)
    line_counts, expected = Counter(), []
    for customer, _, sub_category, count in history:
        line_counts[customer, sub_category] += count
    for customer, purchased in purchases(sample, "<").items():
        weights = {
            sub: line_counts[customer, sub] / n + PRIOR_PURCHASES / len(history)
            for sub, n in sub_category_totals.items()
        }
        scores = sorted(
            (-weights[sub] * n, product)
            for (product, sub), n in buyer_counts.items()
            if product not in purchased
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(scores[:10], 1)
        ]
    assert row_multiset(recommend_products(spark, sample)) == row_multiset(expected)


def test_recommendations_beat_best_seller_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    train_purchases = purchases(source, "<")
    holdout_purchases = purchases(source, ">=")
    buyer_counts = row_multiset(
        (product,) for products in train_purchases.values() for product in products
    )
    best_sellers = [
        product
        for (product,) in sorted(
            buyer_counts, key=lambda key: (-buyer_counts[key], key)
        )
    ]
    baseline = [
        (customer, product)
        for customer, products in train_purchases.items()
        for product in [
            p for p in best_sellers[: len(products) + 10] if p not in products
        ][:10]
    ]

    def count_hits(pairs):
        return sum(
            product in holdout_purchases.get(customer, ())
            for customer, product in pairs
        )

    assert count_hits(
        recommend_products(spark, source).drop("pick_rank").collect()
    ) > 1.1 * count_hits(baseline)

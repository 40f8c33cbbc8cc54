"""Test sketches against exact results, and models against holdout data and baselines."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from orderloom.models import churn, clusters, forecast, recommendations
from orderloom.models.tastes import TasteModel
from orderloom.operators import sketches
from orderloom.plans.definitions import definition
from orderloom.shop import REPORT_COLUMNS
from orderloom.sources.tables import load_shop
from tests.support import line, run_sql, make_shop, collect_sorted_rows

APPROX_QUERIES = [
    sketches.approx_customer_counts,
    sketches.approx_active_customers,
    sketches.approx_order_quantiles,
    sketches.approx_rfm_scores,
    forecast.revenue_forecast,
    churn.churn_prediction,
    clusters.customer_clusters,
    recommendations.product_recommendations,
]


@pytest.fixture(scope="module")
def exact(sample_data):
    def run_definition(name: str, columns: str = "*") -> pd.DataFrame:
        return run_sql(
            sample_data / "sf0.1", f"SELECT {columns} FROM ({definition(name)})"
        ).to_pandas()

    return run_definition


@pytest.fixture(scope="module")
def shop(spark, sample_data):
    return load_shop(spark, str(sample_data / "sf0.1")).pinned(*REPORT_COLUMNS)


@pytest.fixture(scope="module")
def orders(exact):
    return exact("valid_orders", "order_id, order_ts, customer_id").merge(
        exact("order_sources")
    )


def filter_to_group(orders: pd.DataFrame, row) -> pd.DataFrame:
    for key in ("order_month", "source_label"):
        orders = orders if row[key] is None else orders[orders[key] == row[key]]
    return orders


def assert_close(estimate: int, expected: int) -> None:
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


def assert_quantile(estimate, values: pd.Series, quantile: float) -> None:
    assert (values < estimate).mean() <= quantile + 0.01 and (
        values <= estimate
    ).mean() >= quantile - 0.01


def test_approx_customer_counts_and_subtotals(shop, orders):
    rows = sketches.approx_customer_counts(shop).collect()
    assert sum(row.orders for row in rows) == 4 * len(orders)
    for row in rows:
        group = filter_to_group(orders, row)
        assert row.orders == len(group)
        assert_close(row.approx_customers, group.customer_id.nunique())


def test_approx_active_customers(shop, orders):
    order_days = orders.order_ts.dt.normalize()
    for row in sketches.approx_active_customers(shop).collect():
        age_days = (pd.Timestamp(row.order_day) - order_days).dt.days
        assert row.orders_30d == age_days.between(0, 29).sum()
        assert_close(
            row.active_30d, orders.customer_id[age_days.between(0, 29)].nunique()
        )
        assert_close(
            row.active_90d, orders.customer_id[age_days.between(0, 89)].nunique()
        )


def test_approx_active_customers_fills_date_gaps(spark):
    rows = [
        line(1, "2025-01-01", customer_id="a"),
        line(2, "2025-07-01"),
        line(3, "2025-12-31", order_status="取消"),
    ]
    daily_rows = collect_sorted_rows(
        sketches.approx_active_customers(make_shop(spark, rows))
    )
    assert len(daily_rows) == 365 and [
        sum(counts) for counts in list(zip(*daily_rows))[1:]
    ] == [60, 30, 90]


def test_approx_order_quantiles(shop, orders):
    for row in sketches.approx_order_quantiles(shop).collect():
        totals = filter_to_group(orders, row).order_total
        assert row.orders == len(totals) and set(row[3:]) <= set(totals)
        for percent in (25, 50, 75, 95):
            assert_quantile(row[f"p{percent}"], totals, percent / 100)


def test_approx_rfm_segment_boundaries(shop, orders):
    scores = sketches.approx_rfm_scores(shop).toPandas().set_index("customer_id")
    assert (
        scores.frequency == orders.groupby("customer_id").size()[scores.index]
    ).all()
    for metric, prefix, class_col in (
        ("recency_days", "recency", "recency_class"),
        ("score", "score", "value_class"),
    ):
        (low,), (high,) = (
            scores[f"{prefix}_low"].unique(),
            scores[f"{prefix}_high"].unique(),
        )
        assert_quantile(low, scores[metric], 0.33)
        assert_quantile(high, scores[metric], 0.67)
        assert (scores[class_col] == np.searchsorted([low, high], scores[metric])).all()


def test_forecast_beats_run_rate_baseline(shop, orders):
    predictions = forecast.revenue_forecast(shop).toPandas()
    holdout = predictions[predictions.phase == "holdout"]
    future = predictions[predictions.phase == "future"]
    holdout_start = pd.Timestamp(holdout.order_day.min())
    in_prior_week = orders.order_ts.between(
        holdout_start - pd.Timedelta(days=7), holdout_start, inclusive="left"
    )
    baseline = float(orders.order_total[in_prior_week].sum()) / 7
    assert (holdout.forecast_rev - holdout.actual_rev).abs().mean() <= 0.9 * (
        baseline - holdout.actual_rev
    ).abs().mean()
    assert (
        len(future) == 30
        and future.actual_rev.isna().all()
        and (predictions.forecast_rev > 0).all()
    )


def test_churn_probabilities_meet_auc_and_calibration_thresholds(shop, orders):
    predictions = churn.churn_prediction(shop).toPandas()
    holdout = predictions[predictions.phase == "holdout"]
    history = orders.dropna(subset="customer_id")
    cutoff = shop.clock.eod - pd.Timedelta(days=90)
    active_before = set(
        history.customer_id[
            history.order_ts.between(
                cutoff - pd.Timedelta(days=90), cutoff, inclusive="left"
            )
        ]
    )
    active_after = set(history.customer_id[history.order_ts >= cutoff])
    churned = holdout.churned.astype(bool)
    assert (set(holdout.customer_id), set(holdout.customer_id[churned])) == (
        active_before,
        active_before - active_after,
    )
    assert set(predictions.customer_id[predictions.phase == "current"]) == active_after

    roc_auc = (
        holdout.churn_probability.rank()[churned].mean() - (churned.sum() + 1) / 2
    ) / (~churned).sum()
    assert (
        roc_auc >= 0.66
        and abs(holdout.churn_probability.mean() - churned.mean()) <= 0.08
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (forecast.revenue_forecast, ["order_day", "forecast_rev"]),
        (churn.churn_prediction, ["customer_id", "churn_probability"]),
    ],
)
def test_holdout_predictions_have_no_data_leakage(spark, model, columns):
    rng, today = random.Random(0), date(2025, 3, 19)
    rows = [
        line(
            n,
            today - timedelta(n % 400),
            rng.randrange(5000),
            customer_id=rng.randrange(300),
        )
        for n in range(900)
    ]
    holdout_rows = [
        line(1000 + n, date(2025, 2, n + 1), 90_000, customer_id=n) for n in range(28)
    ]
    before, after = (
        collect_sorted_rows(
            model(make_shop(spark, data)).where("phase = 'holdout'"), *columns
        )
        for data in (rows, rows + holdout_rows)
    )
    assert before == after and len({prediction for _, prediction in before}) > 1


def test_churn_model_handles_constant_features_and_separable_classes(spark):
    purchases = [(f"regular {n}", month) for n in range(30) for month in range(1, 13)]
    purchases += [(f"passer-by {n}", n % 12 + 1) for n in range(120)]
    rows = [
        line(number, date(2025, month, 15), customer_id=name)
        for number, (name, month) in enumerate(purchases)
    ]
    for row in churn.churn_prediction(make_shop(spark, rows)).collect():
        assert (row.churn_probability < 0.5) == row.customer_id.startswith("regular")


def test_clusters_fit_better_than_rfm_grid(shop, exact):
    customers = (
        clusters.customer_clusters(shop)
        .toPandas()
        .merge(exact("rfm_scores"), how="outer")
    )
    spend = customers.monetary.astype(float).clip(0)
    features = pd.concat(
        [customers.recency_days, np.log1p(customers.frequency), np.log1p(spend)], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def get_centroid_distances(*keys):
        return np.linalg.norm(
            features
            - features.groupby([customers[key] for key in keys]).transform("mean"),
            axis=1,
        )

    assigned_distances = get_centroid_distances("cluster_id")
    centroids = features.groupby(customers.cluster_id).mean().to_numpy()
    nearest_distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.allclose(customers.distance, assigned_distances) and set(
        customers.cluster_id
    ) == set(range(9))
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.95 * (
        get_centroid_distances("recency_class", "value_class") ** 2
    ).sum()


def test_recommendations_beat_popularity_baseline(shop, exact):
    lines = exact("merchandise_lines", "customer_id, product_name, order_ts").dropna()
    is_train = lines.order_ts < pd.Timestamp(shop.clock.month)
    train = lines[is_train].groupby("customer_id").product_name.agg(set).to_dict()
    holdout = lines[~is_train].groupby("customer_id").product_name.agg(set).to_dict()
    best_sellers = (
        lines[is_train]
        .groupby("product_name")
        .customer_id.nunique()
        .sort_values(ascending=False)
        .index
    )

    result = (
        recommendations.product_recommendations(shop)
        .toPandas()
        .sort_values(["customer_id", "ranking"])
    )
    recommended = result.groupby("customer_id").product_name.agg(set).to_dict()
    assert all(
        len(recommended[customer] - products) == 5
        for customer, products in train.items()
    )
    assert (
        len(result) == 5 * len(train)
        and not (result.groupby("customer_id").score.diff() > 0).any()
    )

    eval_customers = [
        customer
        for customer in holdout.keys() & train.keys()
        if holdout[customer] - train[customer]
    ]
    hits = sum(
        bool(holdout[customer] & recommended[customer]) for customer in eval_customers
    )
    baseline_hits = sum(
        bool(
            holdout[customer]
            & set(best_sellers[~best_sellers.isin(train[customer])][:5])
        )
        for customer in eval_customers
    )
    assert len(eval_customers) >= 500 and hits >= 1.3 * baseline_hits


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    products_by_customer = {"all": "abcdefg", "most": "abcde", "one": "a"}
    purchases = [
        (customer, name)
        for customer, names in products_by_customer.items()
        for name in names
    ]
    rows = [
        line(1, "2026-04-01", product=name, customer_id=customer, variant=customer)
        for customer, name in purchases
    ]
    result_df = recommendations.product_recommendations(
        make_shop(spark, [*rows, line(2, "2026-05-01", product="new")])
    )
    expected = [("most", name) for name in "fg"] + [("one", name) for name in "bcdef"]
    assert collect_sorted_rows(result_df, "customer_id", "product_name") == expected


def test_recommends_unpurchased_products_when_customer_bought_most_of_large_catalogue(
    spark,
):
    products_df = spark.range(40_000).selectExpr("id", "string(id) AS product_name")
    reseller_df = products_df.where("id >= 7").selectExpr(
        "'reseller' AS customer_id", "product_name"
    )
    retail_df = products_df.selectExpr(
        "string(id % 2000) AS customer_id", "product_name"
    )
    result = recommendations.recommend(
        reseller_df.union(retail_df), model=TasteModel(groups=3, passes=2)
    ).toPandas()
    assert result.groupby("customer_id").size().tolist() == [5] * 2001
    assert set(result[result.customer_id == "reseller"].product_name) < set("0123456")


def test_approx_customer_counts_returns_grand_total_without_valid_orders(spark):
    shop = make_shop(
        spark, [line(1, "2026-05-01", customer_id="a", order_status="取消")]
    )
    assert collect_sorted_rows(sketches.approx_customer_counts(shop)) == [
        (None, None, 0, 0)
    ]


@pytest.mark.parametrize("estimate", APPROX_QUERIES)
@pytest.mark.parametrize("status", ["done", "取消"])
def test_estimates_are_finite_with_zero_or_one_valid_order(spark, estimate, status):
    rows = estimate(
        make_shop(
            spark, [line(1, "2026-05-01", -5, customer_id="a", order_status=status)]
        )
    ).collect()
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )

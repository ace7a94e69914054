"""Tests for the ML models: holdout accuracy, recovery of injected effects, and no data leakage past the cutoff."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    run_crosscheck_query,
    create_fact_df,
    line,
    collect_rows,
    write_extract,
)
from tillhouse.audits.star import unit_price_outliers
from tillhouse.learning.anomalies import order_anomaly_scores, score_orders
from tillhouse.learning.categories import product_category_prediction
from tillhouse.learning.demand import (
    category_demand_forecast,
    fit_linear_regressions,
    forecast_units,
)
from tillhouse.learning.recommendations import (
    AFFINITY_WEIGHT,
    compute_affinities,
    product_recommendations,
    recommend,
)
from tillhouse.learning.repeat_purchase import (
    predict_repeat_purchases,
    repeat_purchase_prediction,
)
from tillhouse.learning.segments import customer_segments, segment
from tillhouse.learning.uplift import club_coupon_uplift, coupon_uplift, estimate_uplift
from tillhouse.model.shop import Extract
from tillhouse.sources.lookups import literal_table

AUGUST = date(2025, 8, 1)


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    customers = np.array(
        [row[1:] for row in collect_rows(customer_segments(spark, sample_dir))],
        dtype=float,
    )
    features, segments = np.log1p(customers[:, :3].clip(min=0)), customers[:, 3]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[segments == segment_id] for segment_id in range(5)]
    assert sum(map(len, clusters)) == len(
        run_crosscheck_query(sample_dir, "customer_lifetime_value")
    )
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.35 * (features**2).sum()
    )
    assert np.all(np.diff([cluster[:, 2].mean() for cluster in clusters]) > 0)


def test_identical_customers_share_a_segment(spark):
    customers_df = literal_table(
        spark,
        [(3, 1, -5), (3, 1, 0)] * 3,
        "recency_days int, order_count int, net_sgd int",
    )
    assert_rows_equal(segment(customers_df).select("segment").distinct(), [(0,)])


def test_repeat_purchase_predictions_meet_auc_and_brier_score_thresholds(
    spark, sample_dir
):
    predictions_df = repeat_purchase_prediction(spark, sample_dir)
    query = """SELECT customer_id, count(DISTINCT transaction_id) FILTER (transaction_date < '2025-08-01') AS earlier,
                      bool_or(transaction_date BETWEEN '2025-08-01' AND '2025-09-30')::INTEGER
               FROM result WHERE customer_id || transaction_id IS NOT NULL GROUP BY 1 HAVING earlier > 0"""
    assert_rows_equal(
        predictions_df.drop("probability"),
        run_crosscheck_query(sample_dir, "gold_fact_order_items", query),
    )

    labels, probabilities = np.array(
        collect_rows(predictions_df.select("bought_again", "probability"))
    ).T
    auc = (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert auc >= 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_repeat_purchase_probabilities_do_not_leak_future_data(spark, messy_dir):
    fact_df = Extract(spark, messy_dir).fact()
    with_future, without_future = (
        dict(
            collect_rows(
                predict_repeat_purchases(df, AUGUST, 61).select(
                    "customer_id", "probability"
                )
            )
        )
        for df in (fact_df, fact_df.filter(col("transaction_date") < AUGUST))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_repeat_purchase_probability_defaults_to_half_with_insufficient_history(spark):
    assert_rows_equal(
        predict_repeat_purchases(
            create_fact_df(spark, [line(dt="2025-07-31")]), AUGUST, 61
        ),
        [("C1", 1, 0, 0.5)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, samples, scale
):
    sample_dir = str(samples / scale)
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_query = "SELECT customer_id, product_id, transaction_date FROM result"
    for row in run_crosscheck_query(
        sample_dir, "gold_fact_order_items", purchases_query
    ):
        if None not in row:
            (history if row[2] < AUGUST else holdout)[row[0]].add(row[1])
    for row in sorted(product_recommendations(spark, sample_dir).collect()):
        recommendations[row.customer_id].append(row)
    buyer_counts = Counter(itertools.chain.from_iterable(history.values()))
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == history.keys()
    hits = baseline_hits = 0
    for customer, rows in recommendations.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)
        assert len(set(products) & buyer_counts.keys() - history[customer]) == 10
        hits += not holdout[customer].isdisjoint(products)
        baseline_hits += not holdout[customer].isdisjoint(
            [item for item in popular if item not in history[customer]][:10]
        )
    assert hits > baseline_hits


def test_recommendations_match_brute_force_catalog_scoring(spark):
    rng = random.Random(3)
    catalog = [f"P{i:02}" for i in range(25)]
    purchases = {
        f"C{i}": set(rng.choices(catalog, range(25, 0, -1), k=5)) for i in range(40)
    }
    purchases |= {"has nearly all": set(catalog[:23]), "has all": set(catalog)}
    history_df = create_fact_df(
        spark,
        [
            line(key, customer_id=key, product_id=item)
            for key in purchases
            for item in purchases[key]
        ],
    )
    affinity = {
        (product, candidate): value
        for product, candidate, value in collect_rows(compute_affinities(history_df))
    }
    buyer_counts = Counter(itertools.chain.from_iterable(purchases.values()))

    expected = []
    for customer, purchased in purchases.items():
        scores = [
            buyer_counts[candidate] / buyer_counts.total()
            + AFFINITY_WEIGHT
            * sum(affinity.get((product, candidate), 0) for product in purchased)
            / len(purchased)
            for candidate in set(catalog) - purchased
        ]
        expected += [
            (customer, *ranked_score)
            for ranked_score in enumerate(sorted(scores, reverse=True)[:4], start=1)
        ]
    assert_rows_equal(recommend(history_df, count=4).drop("product_id"), expected)


def test_best_seller_affinities_keep_true_associations_and_exclude_chance_cooccurrences(
    spark,
):
    baskets = [("star", f"P{i}") for i in range(120) for _ in range(8)]
    baskets += [("bag", f"other {i}") for i in range(6000)] + [("star", "bag")] * 20
    lines = [
        line(str(i), product_id=product)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    result_df = (
        compute_affinities(create_fact_df(spark, lines))
        .filter("product_id = 'star'")
        .select("companion")
    )
    assert_rows_equal(result_df, [(f"P{i}",) for i in range(120)])


def test_forecast_estimates_level_from_history_of_any_age(spark):
    rows = [("toys", AUGUST - timedelta(days_ago), 10) for days_ago in range(200, 214)]
    forecast_df = forecast_units(
        literal_table(spark, rows, "category_name string, day date, units bigint"),
        AUGUST,
        1,
    )
    assert_rows_equal(forecast_df, [("toys", AUGUST, 0, 10.0)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, samples, scale):
    sample_dir = str(samples / scale)
    query = "SELECT category_name, transaction_date, coalesce(sum(quantity), 0) FROM result GROUP BY ALL"
    units_sold = Counter(
        {
            row[:2]: row[2]
            for row in run_crosscheck_query(sample_dir, "transactions_denorm", query)
        }
    )
    cutoff = date(2025, 8, 18)
    forecast_rows = collect_rows(category_demand_forecast(spark, sample_dir))
    assert len(forecast_rows) == 28 * len(
        {category for category, day in units_sold if day < cutoff}
    )

    error = naive_error = 0
    for category, day, actual, forecast in forecast_rows:
        assert actual == units_sold[category, day]
        error += abs(forecast - actual)
        naive_error += abs(
            units_sold[category, cutoff + timedelta((day - cutoff).days % 7 - 7)]
            - actual
        )
    assert error < naive_error


def test_forecast_recovers_weekly_seasonality_despite_outlier_and_ignores_future_data(
    spark,
):
    def get_baseline_units(day):
        return 30 if day.weekday() >= 5 else 10

    days = [AUGUST - timedelta(days_ago) for days_ago in range(1, 43)]
    rows = [
        ("toys", day, 900 if day == days[3] else get_baseline_units(day))
        for day in days
    ]
    rows += [
        ("toys", AUGUST, 5000),
        ("returns only", days[0], -4),
        ("too new", AUGUST, 1),
    ]
    forecast_df = forecast_units(
        literal_table(spark, rows, "category_name string, day date, units bigint"),
        AUGUST,
        7,
    )
    horizon = [AUGUST + timedelta(step) for step in range(7)]
    expected = [("toys", day, float(get_baseline_units(day))) for day in horizon] + [
        ("returns only", day, 0.0) for day in horizon
    ]
    assert_rows_equal(forecast_df.drop("actual_units"), expected)


def test_linear_regression_has_zero_slope_for_constant_y_and_no_fit_for_constant_x(
    spark,
):
    points = [
        ("exact", 0.0, 1, 2),
        ("exact", 2.0, 5, 1),
        ("one x", 0.1, 1, 3),
        ("one x", 0.1, 2, 4),
    ]
    points += [("one y", 1.0, 3, 1), ("one y", 2.0, 3, 1)]
    assert_rows_equal(
        fit_linear_regressions(
            literal_table(spark, points, "key string, x double, y int, copies bigint"),
            "key",
        ),
        [
            ("exact", 3, 2.0, 1.0, 1.0),
            ("one x", 7, None, None, None),
            ("one y", 2, 0.0, 3.0, None),
        ],
    )


def test_category_predictions_meet_holdout_accuracy_threshold(spark, sample_dir):
    products = product_category_prediction(spark, sample_dir).collect()
    splits = {
        role: [row for row in products if row.role == role]
        for role in ("train", "test", "unlabelled")
    }
    train, test = splits["train"], splits["test"]
    assert sum(map(len, splits.values())) == len(
        run_crosscheck_query(sample_dir, "silver_products")
    )
    assert {row.predicted_code for row in products} <= {
        row.category_code for row in train
    }
    assert {row.product_id for row in train} & {row.product_id for row in test} <= {
        None
    }
    assert 0.15 <= len(test) / len(train + test) <= 0.25
    assert np.mean([row.predicted_code == row.category_code for row in test]) >= 0.75


@pytest.mark.parametrize(("known", "predicted"), [("", ""), ("other", None)])
def test_category_prediction_handles_one_or_zero_classes_and_invalid_measurements(
    spark, tmp_path, known, predicted
):
    widths = [None, -1.0, float("nan"), float("inf"), 0.0, 1.0]
    products = [
        {"product_id": str(width), "category_code": "", "width_cm": width}
        for width in widths
    ]
    extract_dir = write_extract(
        tmp_path, raw_products=products, raw_category=[(known, "Name")]
    )
    assert_rows_equal(
        product_category_prediction(spark, extract_dir).select("predicted_code"),
        [(predicted,)] * len(widths),
    )


def test_injected_anomalies_are_flagged_with_their_main_factor(spark):
    rng = random.Random(5)
    normal_lines = [
        line(
            str(i),
            quantity=str(rng.randint(1, 4)),
            unit_price=str(rng.randint(20, 80)),
            discount_pct=str(rng.randint(0, 20)),
            order_ts=f"2025-03-09 {rng.randint(12, 20)}:00:00",
        )
        for i in range(600)
    ]
    defaults = {"order_ts": "2025-03-09 15:00:00"}
    anomalies = [
        line("value", **defaults, unit_price="90000", product_id="yacht"),
        line("price", **defaults, unit_price="900", tax_amount="-1500"),
        line("discount", **defaults, discount_pct="85"),
        line("timing", order_ts="2025-03-09 02:30:00"),
    ]
    scored_df = score_orders(
        create_fact_df(
            spark,
            [*normal_lines, *anomalies, line("blank", order_ts=None, quantity=None)],
        )
    )
    assert_rows_equal(
        scored_df.filter("is_suspicious").select("transaction_id", "main_factor"),
        [
            ("value", "value"),
            ("price", "price"),
            ("discount", "discount"),
            ("timing", "timing"),
        ],
    )


def test_most_overpriced_orders_are_flagged_with_low_overall_flag_rate(spark, samples):
    sample_dir = str(samples / "sf0.1")
    overpriced_df = unit_price_outliers(spark, sample_dir).filter(
        "unit_price > median_price"
    )
    overpriced_ids = {row.transaction_id for row in overpriced_df.collect()}
    flags_by_order = dict(
        order_anomaly_scores(spark, sample_dir)
        .select("transaction_id", "is_suspicious")
        .collect()
    )
    assert (
        np.mean([flags_by_order[order_id] for order_id in overpriced_ids - {None}])
        >= 0.8
    )
    assert np.mean(list(flags_by_order.values())) < 0.02


def test_every_order_gets_a_finite_anomaly_score(spark, messy_dir):
    scores = [
        row.anomaly_score for row in order_anomaly_scores(spark, messy_dir).collect()
    ]
    assert len(scores) == len(run_crosscheck_query(messy_dir, "order_totals"))
    assert np.isfinite(scores).all()


def test_uplift_recovers_injected_effect_despite_selection_bias(spark):
    rng, lines = random.Random(9), []
    defaults = {
        "quantity": "1",
        "discount_pct": "0",
        "tax_amount": "0",
        "unit_price_currency": "SGD",
    }
    for customer_id in range(600):
        baseline_spend = rng.choice([100, 700])
        coupon = rng.choice(
            [None, "works", "idle"]
            if baseline_spend == 700
            else [None, None, None, "works"]
        )
        for day, code in (("2025-01-10", None), ("2025-03-10", coupon)):
            price = str(
                baseline_spend + rng.randint(-10, 10) + (40 if code == "works" else 0)
            )
            order = {
                "customer_id": str(customer_id),
                "dt": day,
                "coupon_code": code,
                "unit_price": price,
            }
            lines.append(line(f"{customer_id} {day}", **defaults, **order))
    lines.append(line("alone", dt="2026-01-01", coupon_code="unmatched"))

    customers_df = literal_table(spark, [], "customer_id string, country string")
    estimates = {
        row.coupon_code: row
        for row in estimate_uplift(create_fact_df(spark, lines), customers_df).collect()
    }
    for coupon, effect in {"works": 40, "idle": 0}.items():
        assert (
            abs(estimates[coupon].uplift_sgd - effect)
            < 3 * estimates[coupon].std_error_sgd
            < 5
        )
    assert estimates["unmatched"] == ("unmatched", 1, 0, None, None, None, None)


def test_most_coupon_uses_have_matched_controls(spark, sample_dir):
    coupons = coupon_uplift(spark, sample_dir).collect()
    assert all(row.coupon_code for row in coupons)
    assert sum(row.matched_uses for row in coupons) > 0.6 * sum(
        row.uses for row in coupons
    )


def test_matched_uplift_for_self_selected_members_agrees_with_randomized_trial(
    spark, samples
):
    rows = (
        club_coupon_uplift(spark, str(samples / "sf0.1"))
        .orderBy("coupon_code", "by_lot")
        .collect()
    )
    assert len(rows) == 12
    for opt_in, trial in zip(rows[::2], rows[1::2]):
        assert abs(opt_in.uplift_sgd - trial.uplift_sgd) < 3 * np.hypot(
            opt_in.std_error_sgd, trial.std_error_sgd
        )
        assert opt_in.matched_uses > 0.9 * opt_in.uses


def test_club_coupon_uplift_attributes_only_spend_within_validity_window(
    spark, tmp_path
):
    offers = [
        (member, "tea", AUGUST, member == "user", True)
        for member in ("user", "twin", "keen")
    ]
    spend = [
        ("user", -57, 500),
        ("user", 0, 30),
        ("user", 27, 20),
        ("user", 28, 99),
        ("twin", 5, 10),
        ("keen", -1, 70),
    ]
    purchases = [
        (member, AUGUST + timedelta(day_offset), amount)
        for member, day_offset, amount in spend
    ]
    uplift_df = club_coupon_uplift(
        spark, write_extract(tmp_path, club_offers=offers, club_purchases=purchases)
    )
    assert_rows_equal(
        uplift_df.drop("std_error_sgd"), [("tea", True, 1, 1, 50.0, 10.0, 40.0)]
    )

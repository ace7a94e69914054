"""Tests that recommendations do not depend on how the work is partitioned. The purchases are synthetic."""

from tests.support import assert_rows_equal, collect_rows
from tillhouse.learning import recommendations


def test_recommendations_are_independent_of_group_size_and_best_seller_limit(
    spark, monkeypatch
):
    history_df = spark.range(120).selectExpr(
        "string(if(id < 20, 0, id div 2 % 17)) AS customer_id",
        "string(id div 2) AS transaction_id",
        "string(id % 30) AS product_id",
    )
    expected = collect_rows(recommendations.recommend(history_df))
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_GROUP", 6)
    monkeypatch.setattr(recommendations, "BEST_SELLERS", 5)
    assert_rows_equal(recommendations.recommend(history_df), expected)

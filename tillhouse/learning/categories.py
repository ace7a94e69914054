"""Category prediction from physical attributes, for products whose category code is missing or unknown."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, floor, lit, when

from tillhouse.learning.features import log_scale
from tillhouse.model.shop import open_shop
from tillhouse.operators.joins import enrich
from tillhouse.operators.sampling import draw

CATEGORICAL_FEATURES = ("material", "size", "color")
NUMERIC_FEATURES = ("weight_grams", "length_cm", "width_cm", "height_cm")
# Measurements are binned in steps of 0.25 on the natural log scale, so each bin is 28% wider than the last.
BINS_PER_LOG_UNIT = 4
NUM_HASHED_FEATURES = 1 << 12


def _bin_measurement(column: str) -> Column:
    return when(
        col(column).isNotNull(),
        floor(log_scale(column) * BINS_PER_LOG_UNIT).cast("string"),
    )


def predict_categories(
    products: DataFrame,
    categories: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Assign every silver product a ``role`` (train, test or unlabelled) and a ``predicted_code``.

    Naive Bayes trains in one pass and ignores null features. The train/test split is keyed on
    product ID, so duplicates of a product cannot leak from the training set into the test set.
    """
    known_codes = categories.select(
        "category_code", lit(True).alias("is_labelled")
    ).distinct()
    split_value = when(
        col("product_id").isNotNull(), draw(seed, "product_id")
    ).otherwise(draw(seed, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES))
    role = (
        when(col("is_labelled").isNull(), "unlabelled")
        .when(split_value < test_fraction, "test")
        .otherwise("train")
    )
    dataset = enrich(products, known_codes, ["category_code"]).withColumn("role", role)

    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    examples = hasher.transform(
        dataset.withColumns({name: _bin_measurement(name) for name in NUMERIC_FEATURES})
    )
    training = examples.filter(col("role") == "train")
    classes = sorted(
        code for (code,) in training.select("category_code").distinct().collect()
    )
    if classes:
        label = array_position(lit(classes), col("category_code")) - 1
        examples = (
            NaiveBayes(smoothing=0.1)
            .fit(training.withColumn("label", label))
            .transform(examples)
        )
        predicted_code = lit(classes)[col("prediction").cast("int")]
    else:
        predicted_code = lit(None).cast("string")
    return examples.select(
        "product_id", "category_code", "role", predicted_code.alias("predicted_code")
    )


def product_category_prediction(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Predict every product's category code, holding out 20% of the labelled products for testing."""
    shop = open_shop(spark, shop_dir)
    return predict_categories(shop.table("slv_products"), shop.table("slv_category"))

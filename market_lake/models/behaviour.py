"""Trading behaviour features for clustering coins and predicting their categories."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.functions.facts import relative_range
from market_lake.functions.numbers import finite_or_null
from market_lake.functions.statistics import has_variance
from market_lake.operators.joins import prepare_for_skew_join
from market_lake.sources.scratch import materialize

_SEGMENT_FEATURES = ("price_level", "relative_range", "turnover")
_CATEGORY_FEATURES = (
    *_SEGMENT_FEATURES,
    "cap_level",
    "typical_range",
    "typical_turnover",
    "daily_move",
)


def build_coin_features(facts: DataFrame) -> DataFrame:
    """Average trading features per ``crypto_key`` over facts with a positive price and market cap."""
    turnover = F.col("total_volume") / F.col("market_cap")
    return (
        facts.filter((F.col("current_price") > 0) & (F.col("market_cap") > 0))
        .groupBy("crypto_key")
        .agg(
            F.avg(F.log10("current_price")).alias("price_level"),
            F.avg(relative_range()).alias("relative_range"),
            F.avg(turnover).alias("turnover"),
            F.avg(F.log10("market_cap")).alias("cap_level"),
            # The log transform excludes zero-filled missing values and dampens outliers.
            F.avg(F.log10(relative_range())).alias("typical_range"),
            F.avg(F.log10(turnover)).alias("typical_turnover"),
            F.avg(F.abs("price_change_pct_24h")).alias("daily_move"),
        )
    )


def cluster_by_behaviour(
    facts: DataFrame, clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster coins with k-means on standardised price level, daily range and turnover."""
    features = materialize(
        build_coin_features(facts).select("crypto_key", *_SEGMENT_FEATURES)
    )
    finite_cols = [finite_or_null(F.col(name)) for name in _SEGMENT_FEATURES]
    n_coins, *stats = features.agg(
        F.count("*"),
        *(
            F.struct(F.avg(c), F.when(has_variance(c), F.stddev_pop(c)))
            for c in finite_cols
        )
    ).first()
    if not n_coins:
        return features.withColumn("cluster", F.lit(0).cast("long"))
    scaled = [
        F.try_divide(c - F.lit(mean), F.lit(std))
        for c, (mean, std) in zip(finite_cols, stats)
    ]
    points = features.withColumn("features", _to_feature_vector(scaled))
    # The default block solver fails if initialisation finds fewer than k distinct centroids.
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        points
    )
    return model.transform(points).select(
        *features.columns, F.col("prediction").cast("long").alias("cluster")
    )


def predict_categories(
    facts: DataFrame,
    coins: DataFrame,
    mapping: DataFrame,
    categories: DataFrame,
    seed: int = 7,
) -> DataFrame:
    """Train on the manually labelled coins and predict a category for every traded coin.

    Uses a random forest because the manual labels are noisy. The only features are market
    measures. Labelled coins whose key is divisible by 5 are held out as the 'test' split.
    """
    labels = mapping.join(categories, "category_key", "left_semi").select(
        "coin_id", F.col("category_key").alias("label")
    )
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("crypto_key") % 5 == 0, "test")
        .otherwise("train")
    )
    features = _to_feature_vector([F.col(name) for name in _CATEGORY_FEATURES])
    examples = materialize(
        coins.join(prepare_for_skew_join(build_coin_features(facts)), "crypto_key")
        .join(labels, "coin_id", "left")
        .select("coin_id", split.alias("split"), "label", features.alias("features"))
    )
    training = examples.filter(F.col("split") == "train")
    classes = sorted(row.label for row in training.select("label").distinct().collect())
    if len(classes) < 2:
        predicted = F.lit(classes[0] if classes else None)
    else:
        class_keys = F.array(*(F.lit(key).cast("long") for key in classes))
        forest = RandomForestClassifier(
            labelCol="class", numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=seed
        )
        indexed = training.withColumn(
            "class", F.array_position(class_keys, F.col("label")) - 1
        )
        examples = forest.fit(indexed).transform(examples)
        predicted = F.get(class_keys, F.col("prediction").cast("int"))
    return examples.select(
        "coin_id",
        "split",
        "label",
        predicted.cast("long").alias("predicted_category_key"),
    )


def _to_feature_vector(values: list[Column]) -> Column:
    return array_to_vector(
        F.array(*(F.coalesce(finite_or_null(v), F.lit(0.0)) for v in values))
    )

"""Models trained on contracts: category prediction, amount estimation and peer clustering."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.lots import get_authority_id
from tenderlens.functions.text import holds
from tenderlens.functions.values import cpv_division
from tenderlens.operators.joins import join_lookup
from tenderlens.schema import AMOUNT, CATEGORY, CONTRACT_TYPE, PROCEDURE, TITLE, YEAR
from tenderlens.storage.workspace import materialize

# Number of feature hashing buckets, which keeps the model size independent of the vocabulary.
TITLE_FEATURES = 1 << 15

# Group size, in lots, at which the observed effect on the amount is shrunk by half.
SHRINKAGE_LOTS = 5


def predict_divisions(contracts: DataFrame, holdout_from: int) -> DataFrame:
    """Predict the CPV division from title tokens with a naive Bayes classifier.

    Returns one row per titled contract that lacks a category (`missing`) or was published in the
    year `holdout_from` or later (`holdout`). All other titled contracts form the training set.
    """
    division = cpv_division(F.col(CATEGORY))
    subset = F.when(division.isNull(), "missing").when(
        F.col(YEAR) >= holdout_from, "holdout"
    )
    is_training = F.col("subset").isNull()
    dataset = materialize(
        contracts.dropna(subset=TITLE).select(
            "cig", subset.alias("subset"), division.alias("division"), TITLE
        )
    )
    divisions = _distinct_divisions(dataset.filter(is_training))
    output_columns = ["cig", "subset", "division"]
    if not divisions:
        return dataset.select(
            *output_columns, F.lit(None).cast("string").alias("predicted_division")
        )

    tokenized = dataset.withColumn(
        "words", F.regexp_extract_all(TITLE, F.lit(r"\p{L}+"), 0)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=TITLE_FEATURES
    )
    features = hashing_tf.setBinary(True).transform(tokenized)
    label = F.array_position(F.lit(divisions), F.col("division")) - 1
    model = NaiveBayes(smoothing=0.1).fit(
        features.filter(is_training).withColumn("label", label)
    )
    predicted_division = F.get(F.lit(divisions), F.col("prediction").cast("int"))
    scored = model.transform(features.filter(~is_training))
    return scored.select(
        *output_columns, predicted_division.alias("predicted_division")
    )


def expected_amounts(contracts: DataFrame, score_from: int) -> DataFrame:
    """Estimate contract amounts from the year `score_from` onward, using similar earlier contracts.

    The log amount is modelled as an intercept plus a procedure effect and a purchase type effect.
    Effects estimated from few lots are shrunk towards zero, and unseen groups have zero effect.
    Training takes one pass over the data; all later steps use the per-group sums.
    """
    amount = F.col(AMOUNT)
    lot_count = F.col("lots")
    residual = F.col("residual")
    factors = {
        "procedure": F.struct(PROCEDURE),
        "purchase": F.struct(CONTRACT_TYPE, cpv_division(F.col(CATEGORY))),
    }
    dataset = materialize(
        contracts.filter(amount > 0).select(
            "cig",
            AMOUNT,
            holds(F.col(YEAR) >= score_from).alias("is_scored"),
            *[factor.alias(name) for name, factor in factors.items()],
        )
    )
    group_stats = materialize(
        dataset.filter(~F.col("is_scored"))
        .groupBy(*factors)
        .agg(F.count("*").alias("lots"), F.sum(F.ln(amount)).alias("residual"))
    )
    intercept = F.lit(
        group_stats.agg(F.sum(residual) / F.sum(lot_count)).first()[0]
    ).cast("double")
    group_stats = group_stats.withColumn("residual", residual - lot_count * intercept)
    scored = dataset.filter("is_scored").withColumn("log_expected", intercept)
    for name in factors:
        shrunk_effect = F.sum(residual) / (F.sum(lot_count) + SHRINKAGE_LOTS)
        effects = group_stats.groupBy(name).agg(shrunk_effect.alias(f"{name}_effect"))
        effect = F.coalesce(f"{name}_effect", F.lit(0))
        group_stats = join_lookup(group_stats, effects, name).withColumn(
            "residual", residual - lot_count * effect
        )
        scored = join_lookup(scored, effects, name, "left")
        scored = scored.withColumn("log_expected", F.col("log_expected") + effect)
    expected = F.exp("log_expected")
    return scored.select(
        "cig",
        AMOUNT,
        expected.alias("expected_amount"),
        (amount / expected).alias("ratio"),
    )


def peer_groups(
    contracts: DataFrame, groups: int = 8, min_lots: int = 10, seed: int = 1
) -> DataFrame:
    """Cluster authorities with k-means on their share of contracts in each CPV division.

    `distance` is the Euclidean distance from an authority to its cluster centroid. Authorities
    with fewer than `min_lots` categorised contracts are returned with a null group.
    """
    has_min_lots = F.col("lots") >= min_lots
    counts = materialize(
        contracts.groupBy(
            get_authority_id(), cpv_division(F.col(CATEGORY)).alias("division")
        )
        .count()
        .dropna()
    )
    divisions = _distinct_divisions(counts)
    counts_by_division = F.map_from_entries(
        F.collect_list(F.struct("division", "count"))
    )
    shares = [
        F.coalesce(F.col("bought")[name], F.lit(0)) / F.col("lots")
        for name in divisions
    ]
    authorities = materialize(
        counts.groupBy("authority_id")
        .agg(F.sum("count").alias("lots"), counts_by_division.alias("bought"))
        .select(
            "authority_id",
            "lots",
            F.array(*shares).cast("array<double>").alias("profile"),
        )
        .sortWithinPartitions("authority_id")
    )
    unclustered = authorities.filter(~has_min_lots).select(
        "authority_id",
        "lots",
        F.lit(None).cast("int").alias("peer_group"),
        F.lit(None).cast("double").alias("distance"),
    )
    if authorities.filter(has_min_lots).isEmpty():
        return unclustered

    features = authorities.filter(has_min_lots).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    model = KMeans(k=groups, seed=seed, maxIter=100, predictionCol="peer_group").fit(
        features
    )
    clustered = model.transform(features)
    centroids = clustered.groupBy("peer_group").agg(
        F.array(*[F.avg(F.col("profile")[i]) for i in range(len(divisions))]).alias(
            "centre"
        )
    )
    distance = _euclidean_distance(F.col("profile"), F.col("centre"))
    return (
        join_lookup(clustered, centroids, "peer_group")
        .select("authority_id", "lots", "peer_group", distance.alias("distance"))
        .union(unclustered)
    )


def _distinct_divisions(df: DataFrame) -> list[str]:
    """Collect the distinct divisions. They are two-digit codes, so at most 100 reach the driver."""
    return sorted(row.division for row in df.select("division").distinct().collect())


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

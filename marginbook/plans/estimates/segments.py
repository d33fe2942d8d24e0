"""Customer segmentation by revenue, activity, profitability and discount rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, clamp, alias_columns
from marginbook.functions.measures import profit
from marginbook.functions.money import ratio, total
from marginbook.plans.estimates.records import load_parameters, save_parameters
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.stored import open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize

FEATURES = ("log_revenue", "log_lines", "profit_rate", "discount_rate")


def customer_segments(
    spark: SparkSession, tables: Tables, location: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers with positive revenue using k-means on four standardised features.

    The scaling parameters and centroids are saved at `location`, so `assign_segments` can score new customers.
    """
    customers = materialize(build_customer_features(read_ledger(spark, tables)))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    means, stddevs = customers.agg(
        *(F.array(*map(agg_fn, FEATURES)) for agg_fn in (F.avg, F.stddev_pop))
    ).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]

    features_df = customers.select(
        array_to_vector(F.array(*_standardise_features(means, scales))).alias(
            "features"
        )
    )
    kmeans_model = KMeans(k=segments, seed=1, maxIter=30, tol=0.01).fit(features_df)
    model = open_table(spark, location, "customer-segments")
    save_parameters(
        model,
        means=means,
        scales=scales,
        centres=[c.tolist() for c in kmeans_model.clusterCenters()],
    )
    return assign_segments(customers, model)


def build_customer_features(ledger: DataFrame) -> DataFrame:
    """Build features for each customer with positive revenue. Profit and discount rates are clamped to [-1, 1]."""
    revenue = total("restored_revenue")

    def share_of_revenue(amount: Column) -> Column:
        return clamp(ratio(total(amount), revenue), -1.0, 1.0)

    features = alias_columns(
        log_revenue=F.ln(revenue),
        log_lines=F.ln(F.count("*")),
        profit_rate=share_of_revenue(profit()),
        discount_rate=share_of_revenue(F.col("discount_total")),
    )
    return (
        ledger.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(*features)
        .filter(all_not_null("log_revenue"))
    )


def assign_segments(customers: DataFrame, model: VersionedTable) -> DataFrame:
    """Add `segment`, the index of the nearest saved centroid, to the output of `build_customer_features`."""
    params = load_parameters(model)
    scaled_features = _standardise_features(params["means"], params["scales"])
    distances = [
        F.struct(
            *alias_columns(
                distance=sum((x - c) ** 2 for x, c in zip(scaled_features, centroid)),
                segment=F.lit(segment),
            )
        )
        for segment, centroid in enumerate(params["centres"])
    ]
    return customers.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]

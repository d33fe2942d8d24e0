"""Pricing models: base price estimation and price elasticity of demand."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import or_zero
from marginbook.operators.joins import (
    join_lookup,
    join_skewed_lookup,
    broadcast_if_small,
)
from marginbook.operators.months import latest_month, with_month
from marginbook.plans.estimates.records import report_metrics
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.stored import open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize

_BUYER_KEYS = ("customer_id", "channel")
# Exponential decay per month for an item's current price level. Favors recent months, since prices move in steps.
_MONTHLY_DECAY = 0.4


def price_elasticity(
    spark: SparkSession, tables: Tables, min_rows: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log unit price per item and channel.

    The slope is the elasticity: the percentage change in quantity ordered for a 1% change in price.
    """
    price = F.col("discounted_unit_price")
    qty = F.col("qty")
    can_fit = (
        (F.count("*") >= min_rows)
        & (F.min(price) < F.max(price))
        & (F.min(qty) < F.max(qty))
    )
    regression_aggs = {
        "elasticity": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    return (
        read_ledger(spark, tables)
        .filter(all_not_null("item_code") & (qty > 0) & (price > 0))
        .withColumns({"log_qty": F.ln(qty), "log_price": F.ln(price)})
        .groupBy("item_code", "channel")
        .agg(
            F.count("*").alias("observations"),
            *(
                F.when(can_fit, agg_fn("log_qty", "log_price")).alias(name)
                for name, agg_fn in regression_aggs.items()
            ),
        )
    )


def base_price_estimate(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    test_months: int = 3,
) -> DataFrame:
    """Estimate a base price for every row, so that one can be suggested where it is missing.

    The estimate is the item's monthly price level times a buyer effect; both are saved at `location`. The
    latest months are held out (`row_use` is `test`), and the test error is saved along with that of a baseline
    that predicts the item's mean price.
    """
    ledger = read_ledger(spark, tables)
    is_priced = F.col("unit_base_price") > 0
    is_held_out = F.col("month") > latest_month(ledger) - test_months
    split_label = (
        F.when(is_priced & is_held_out, "test")
        .when(is_priced, "train")
        .otherwise("unpriced")
    )
    dataset = with_month(ledger).select(
        *("row_id", "month", "item_code", "customer_id", "channel"),
        *alias_columns(
            row_use=split_label, price=F.col("unit_base_price").cast("double")
        ),
    )
    train_df = dataset.filter(F.col("row_use") == "train")
    model = open_table(spark, location, "base-price-model")
    fit_base_prices(train_df, model)
    predictions = estimate_base_prices(dataset, model)
    report_metrics(
        model,
        _compute_percentage_errors(
            predictions.filter(F.col("row_use") == "test"), train_df
        ),
    )
    return predictions.select("row_id", "row_use", "estimated_price")


def fit_base_prices(train_df: DataFrame, model: VersionedTable) -> None:
    """Fit and save buyer effects (mean log-price residuals) and monthly item price levels net of those effects."""
    price_stats = materialize(
        train_df.groupBy("item_code", "month", *_BUYER_KEYS).agg(
            *alias_columns(rows=F.count("*"), log_price=F.avg(F.ln("price")))
        )
    )
    log_price = F.col("log_price")
    row_count = F.sum("rows").alias("rows")
    item_means = broadcast_if_small(
        price_stats.groupBy("item_code").agg(_weighted_mean(log_price).alias("usual"))
    )
    effect = _weighted_mean(log_price - F.col("usual")).alias("effect")
    buyers_table = model.side_table("buyers")
    buyers_table.overwrite(
        join_lookup(price_stats, item_means, ["item_code"], "inner")
        .groupBy(*_BUYER_KEYS)
        .agg(effect, row_count)
    )

    stats_with_effects = join_lookup(
        price_stats, buyers_table.read().drop("rows"), _BUYER_KEYS, null_keys_match=True
    )
    level = _weighted_mean(log_price - or_zero("effect")).alias("level")
    model.overwrite(
        stats_with_effects.groupBy("item_code", "month").agg(level, row_count)
    )


def estimate_base_prices(df: DataFrame, model: VersionedTable) -> DataFrame:
    """Add `estimated_price` from a saved model.

    An unseen customer falls back to the channel effect, an unseen month to the item's current price level, and
    an unseen item to the global mean level.
    """
    levels = model.read()
    buyer_effects = model.side_table("buyers").read()
    age_months = F.max("month").over(Window.partitionBy("item_code")) - F.col("month")
    decayed_levels = levels.withColumn(
        "rows", F.col("rows") * F.pow(F.lit(_MONTHLY_DECAY), age_months)
    )
    df = join_skewed_lookup(df, buyer_effects.drop("rows"), _BUYER_KEYS)
    for join_keys, lookup in (
        (
            ["channel"],
            buyer_effects.groupBy("channel").agg(
                _weighted_mean(F.col("effect")).alias("channel_effect")
            ),
        ),
        (["item_code", "month"], levels.drop("rows")),
        (
            ["item_code"],
            decayed_levels.groupBy("item_code").agg(
                _weighted_mean(F.col("level")).alias("current_level")
            ),
        ),
    ):
        df = join_lookup(df, broadcast_if_small(lookup), join_keys)
    level = F.coalesce(
        "level", "current_level", levels.agg(_weighted_mean(F.col("level"))).scalar()
    )
    return df.withColumn(
        "estimated_price",
        F.exp(level + or_zero(F.coalesce("effect", "channel_effect"))),
    )


def _compute_percentage_errors(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    baseline = broadcast_if_small(
        train_df.groupBy("item_code").agg(F.avg("price").alias("item_mean"))
    )
    prediction_cols = {"model_mape": "estimated_price", "item_mean_mape": "item_mean"}
    errors = (
        F.avg(F.abs(F.col(column) / F.col("price") - 1)).alias(name)
        for name, column in prediction_cols.items()
    )
    return join_lookup(test_df, baseline, ["item_code"], "inner").agg(
        F.count("*").alias("test_rows"), *errors
    )


def _weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of `value`, weighted by the `rows` column."""
    return F.sum(value * F.col("rows")) / F.sum("rows")

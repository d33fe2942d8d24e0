"""Price audits: base price history, and price deviations and outliers in posted rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import SUM_TYPE, finish_totals, or_zero, multiply, total
from marginbook.functions.text import to_id
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small
from marginbook.operators.months import group_consecutive_months, with_month
from marginbook.operators.ordered import exact_median
from marginbook.operators.pricing import (
    CUSTOMER_GRAIN,
    ITEM_GRAIN,
    PriceBook,
    select_winning_prices,
)
from marginbook.operators.revenue import with_base_revenue
from marginbook.operators.winners import deduplicate_lines
from marginbook.policy import GENERIC, DEFAULT_POLICY, Policy
from marginbook.sources.inputs import Tables, read_deliveries, read_ledger, read_table
from marginbook.sources.workspace import materialize


def base_price_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ranges of consecutive months at the same price per item and customer, each with the previous price."""
    keys = ("item_code", "customer_id")
    selected_prices = with_month(
        select_winning_prices(read_table(spark, tables, "base_prices"), CUSTOMER_GRAIN)
    )
    # Repartition by item and customer so that the range grouping and the lag window share one shuffle.
    monthly_prices = selected_prices.filter(
        all_not_null("unit_base_price")
    ).repartition(*keys)
    validity_ranges = group_consecutive_months(
        monthly_prices, [*keys, "unit_base_price"]
    ).agg(
        *alias_columns(
            first_period=F.min("period"),
            last_period=F.max("period"),
            month_count=F.count("*").cast("int"),
        )
    )
    previous_price = F.lag("unit_base_price").over(
        Window.partitionBy(*keys).orderBy("first_period")
    )
    return validity_ranges.select(
        *keys,
        "first_period",
        "last_period",
        "month_count",
        "unit_base_price",
        *alias_columns(previous_price=previous_price)
    )


def base_price_recheck(
    spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return posted generic rows whose base price differs from the previous month's, with the base revenue impact."""
    posted = (
        read_ledger(spark, tables)
        .filter(F.col("product_class") == GENERIC)
        .withColumn("id", to_id("source_id"))
        .withColumnsRenamed(
            {"unit_base_price": "old_price", "base_revenue_factored": "old_revenue"}
        )
    )
    pricing_flags = deduplicate_lines(
        read_deliveries(spark, tables).select("id", "by_customer")
    )
    price_book = PriceBook(read_table(spark, tables, "base_prices"))
    repriced = price_book.price(
        join_skewed_lookup(posted, pricing_flags, ["id"], "inner"), identity="row_id"
    )
    mismatched = repriced.filter(
        all_not_null("unit_base_price") & ~F.equal_null("unit_base_price", "old_price")
    )
    return finish_totals(
        with_base_revenue(mismatched, policy).select(
            "row_id",
            "old_price",
            F.col("unit_base_price").alias("new_price"),
            "base_amount",
            "base_revenue_factored",
            (or_zero("base_revenue_factored") - or_zero("old_revenue")).alias(
                "revenue_change"
            ),
        )
    )


def below_base_price_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum the shortfall below base price per sales rep, customer and item, and identify the row with the largest."""
    unit_shortfall = F.col("unit_base_price") - F.col("discounted_unit_price")
    # Negate the shortfall so that min() picks the largest, breaking ties by lowest row id.
    sort_key = F.when(
        all_not_null("shortfall"), F.struct(-F.col("shortfall"), "row_id")
    )
    return (
        read_ledger(spark, tables)
        .filter(
            (F.col("qty") > 0)
            & all_not_null("discounted_unit_price", "unit_base_price")
        )
        .withColumn(
            "shortfall",
            F.when(unit_shortfall > 0, multiply(unit_shortfall, "qty", SUM_TYPE)),
        )
        .groupBy("sales_rep", "customer_id", "item_code")
        .agg(
            *alias_columns(
                priced_rows=F.count("*"),
                below_rows=F.count("shortfall"),
                shortfall=total("shortfall"),
                worst_row_id=F.min(sort_key)["row_id"],
            )
        )
        .filter(F.col("below_rows") > 0)
        .transform(finish_totals)
    )


def unit_price_outliers(
    spark: SparkSession, tables: Tables, min_rows: int = 5, deviations: int = 5
) -> DataFrame:
    """Return rows whose unit price is an outlier for the item and month, suggesting a data entry error.

    A price is flagged if it is further from the median than both `deviations` median absolute deviations
    and half the median. Both medians are exact and are computed from row counts per distinct price.
    """
    priced = (
        read_ledger(spark, tables)
        .filter(all_not_null(*ITEM_GRAIN) & (F.col("gross_unit_price") > 0))
        .select("row_id", *ITEM_GRAIN, "gross_unit_price")
    )
    counts = materialize(
        priced.groupBy(*ITEM_GRAIN, "gross_unit_price").agg(
            F.count("*").alias("row_count")
        )
    )
    medians = exact_median(
        counts, ITEM_GRAIN, "gross_unit_price", "median_price", min_rows
    )

    abs_deviation = F.abs(F.col("gross_unit_price") - F.col("median_price"))
    with_medians = join_skewed_lookup(
        counts, broadcast_if_small(medians), ITEM_GRAIN, "inner", "gross_unit_price"
    )
    with_deviations = with_medians.withColumn("distance", abs_deviation)
    price_stats = exact_median(
        with_deviations, [*ITEM_GRAIN, "median_price"], "distance", "median_deviation"
    )
    return (
        join_skewed_lookup(priced, broadcast_if_small(price_stats), ITEM_GRAIN, "inner")
        .filter(
            (abs_deviation > F.col("median_deviation") * deviations)
            & (abs_deviation * 2 > F.col("median_price"))
        )
        .withColumns(
            {
                name: F.col(name).cast("decimal(38,10)")
                for name in ("median_price", "median_deviation")
            }
        )
    )

"""Base price lookups for source lines, with fallback prices for unmatched lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.periods import is_period
from marginbook.operators.joins import join_skewed_lookup
from marginbook.operators.months import with_month
from marginbook.operators.posting import filter_generic_deliveries
from marginbook.operators.pricing import (
    CUSTOMER_GRAIN,
    ITEM_GRAIN,
    PRICE_ORDER,
    PriceBook,
    applicable_offer,
    select_winning_prices,
)
from marginbook.operators.winners import deduplicate_lines, select_top_per_key
from marginbook.policy import GENERIC
from marginbook.sources.inputs import Tables, read_deliveries, read_table


def item_price_list(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top-ranked base price for each month and item."""
    return select_winning_prices(read_table(spark, tables, "base_prices"), ITEM_GRAIN)


def pick_price_winner(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top-ranked prices at item and customer grain, with candidate and distinct price counts."""
    candidates = read_table(spark, tables, "base_prices").filter(
        all_not_null(*ITEM_GRAIN)
    )
    item_candidates = candidates.drop("customer_id").withColumn("grain", F.lit("item"))
    customer_candidates = candidates.filter(all_not_null("customer_id")).withColumn(
        "grain", F.lit("customer")
    )
    keys = ("grain", *CUSTOMER_GRAIN)
    selected_prices = select_top_per_key(
        item_candidates.unionByName(customer_candidates, allowMissingColumns=True),
        keys,
        PRICE_ORDER,
        candidates=F.count("*"),
        distinct_prices=F.count_distinct("unit_base_price"),
    )
    return selected_prices.select(
        *keys,
        "price_id",
        "price_date",
        "unit_base_price",
        "candidates",
        "distinct_prices",
    )


def prior_month_base_price(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the previous month's base price for each source line, or the reason there is no match."""
    price_book = PriceBook(read_table(spark, tables, "base_prices"))
    is_generic = F.equal_null("product_class", F.lit(GENERIC))
    outcome = (
        F.when(~is_generic, "not_generic")
        .when(~is_period("period"), "bad_period")
        .when(F.isnull("price_id"), "no_candidate")
        .otherwise("matched")
    )
    return price_book.price(deduplicate_lines(read_deliveries(spark, tables))).select(
        "id",
        outcome.alias("outcome"),
        *(
            F.when(is_generic, F.col(name)).alias(name)
            for name in ("price_id", "unit_base_price")
        ),
    )


def customer_base_price(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each generic line's item price, customer price, and the price selected by `by_customer`."""
    price_book = PriceBook(read_table(spark, tables, "base_prices"))
    return price_book.offers(
        deduplicate_lines(filter_generic_deliveries(read_deliveries(spark, tables)))
    ).select(
        "id",
        "by_customer",
        *alias_columns(
            item_price="item_price.unit_base_price",
            customer_price="customer_price.unit_base_price",
            unit_base_price=applicable_offer()["unit_base_price"],
        ),
    )


def base_price_fallback(spark: SparkSession, tables: Tables) -> DataFrame:
    """Propose the latest earlier price, with no lookback limit, for generic lines without a prior-month price.

    Prices are first deduplicated to one per key and month, which bounds each history array by the number of months.
    """
    candidates = read_table(spark, tables, "base_prices")
    lines = with_month(filter_generic_deliveries(read_deliveries(spark, tables)))
    unpriced = (
        PriceBook(candidates)
        .price(deduplicate_lines(lines))
        .filter(F.isnull("price_id"))
    )

    non_null_prices = candidates.filter(all_not_null("unit_base_price"))
    for name, grain in (("item_price", ITEM_GRAIN), ("customer_price", CUSTOMER_GRAIN)):
        monthly_prices = F.collect_list(
            F.struct("month", "period", "price_id", "unit_base_price")
        ).alias(name)
        histories = (
            with_month(select_winning_prices(non_null_prices, grain))
            .groupBy(*grain[1:])
            .agg(monthly_prices)
        )
        unpriced = join_skewed_lookup(
            unpriced, histories, grain[1:], identity="id", sample_from=lines
        )

    fallback_price = F.array_max(
        F.filter(applicable_offer(), lambda price: price["month"] < F.col("month"))
    )
    return unpriced.withColumn("proposal", fallback_price).select(
        "id",
        *alias_columns(
            price_id="proposal.price_id",
            price_period="proposal.period",
            unit_base_price="proposal.unit_base_price",
            months_back=F.col("month") - F.col("proposal.month"),
        ),
    )

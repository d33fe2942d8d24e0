"""Look up the base (floor) price that applies to each line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null
from marginbook.functions.periods import period_to_month
from marginbook.operators.joins import (
    join_lookup,
    join_skewed_lookup,
    broadcast_if_small,
)
from marginbook.operators.winners import select_top_per_key
from marginbook.sources.workspace import materialize

# Candidates are ranked by date descending (nulls last), with ties broken by the highest id.
PRICE_ORDER = ("price_date", "price_id")

ITEM_GRAIN = ("period", "item_code")
CUSTOMER_GRAIN = ("period", "item_code", "customer_id")


def select_winning_prices(
    candidates: DataFrame, grain: tuple[str, ...], **aggregates: Column
) -> DataFrame:
    """Select the latest price per month and item, or per month, item and customer.

    At the item grain, both list prices and all customer-specific prices are eligible.
    """
    eligible_prices = candidates.filter(all_not_null(*grain)).select(
        *grain, *PRICE_ORDER, "unit_base_price"
    )
    return select_top_per_key(eligible_prices, grain, PRICE_ORDER, **aggregates)


class PriceBook:
    """Lookup tables of each month's latest prices, which apply to lines in the following month.

    Set `reused` to materialize the lookups once for repeated use, such as across streaming micro-batches.
    """

    def __init__(self, candidates: DataFrame, reused: bool = False):
        def build_lookup(grain: tuple[str, ...], output_col: str) -> DataFrame:
            price = F.struct("price_id", "unit_base_price").alias(output_col)
            effective_month = (period_to_month("period") + 1).alias("_month")
            latest_prices = select_winning_prices(candidates, grain).select(
                effective_month, *grain[1:], price
            )
            return broadcast_if_small(
                materialize(latest_prices) if reused else latest_prices
            )

        self._by_item = build_lookup(ITEM_GRAIN, "item_price")
        self._by_customer = build_lookup(CUSTOMER_GRAIN, "customer_price")

    def offers(self, lines: DataFrame, identity: str = "id") -> DataFrame:
        """Add the previous month's latest prices as the struct columns `item_price` and `customer_price`."""
        lines = lines.withColumn("_month", period_to_month("period"))
        lines = join_skewed_lookup(
            lines,
            self._by_customer,
            ["_month", "item_code", "customer_id"],
            identity=identity,
        )
        return join_lookup(lines, self._by_item, ["_month", "item_code"]).drop("_month")

    def price(self, lines: DataFrame, identity: str = "id") -> DataFrame:
        """Add `price_id` and `unit_base_price` from the calendar month before each line's period.

        There is no fallback: if that month has no candidate, both columns are null.
        """
        price = applicable_offer()
        price_cols = {name: price[name] for name in ("price_id", "unit_base_price")}
        return (
            self.offers(lines, identity)
            .withColumns(price_cols)
            .drop("item_price", "customer_price")
        )


def applicable_offer() -> Column:
    """Select the customer price for `by_customer` lines, with no fallback, and the item price for all others."""
    return F.when(F.col("by_customer"), F.col("customer_price")).otherwise(
        F.col("item_price")
    )

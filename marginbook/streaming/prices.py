"""Incrementally update the price list from a stream of base price candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.functions.columns import all_not_null
from marginbook.functions.periods import is_period
from marginbook.operators.pricing import PRICE_ORDER
from marginbook.operators.winners import select_top_per_key
from marginbook.sources.inputs import Tables, read_table
from marginbook.sources.stored import open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.streaming.replay import replay
from marginbook.streaming.sinks import upsert_changes

PRICE_LIST_KEY = ("item_code", "customer_id")


def maintain_price_list(
    candidates: DataFrame, price_list: VersionedTable
) -> DataStreamWriter:
    """Upsert the latest price per item and customer into `price_list`; a null customer denotes the list price.

    A late-arriving older candidate increments the `candidates` count but does not replace the current price.
    """
    valid_candidates = candidates.filter(
        all_not_null("item_code") & is_period("period")
    )
    latest = select_top_per_key(
        valid_candidates,
        PRICE_LIST_KEY,
        ["period", *PRICE_ORDER],
        candidates=F.count("*"),
    )
    value_columns = (
        "price_id",
        "period",
        "price_date",
        "unit_base_price",
        "candidates",
    )
    return upsert_changes(latest.select(*PRICE_LIST_KEY, *value_columns), price_list)


def stream_current_price_list(
    spark: SparkSession, tables: Tables, location: str | None = None
) -> DataFrame:
    """Stream the base price candidates into the current price list and return the stored result."""
    price_list = open_table(spark, location, "price-list", key=PRICE_LIST_KEY)
    replay(
        read_table(spark, tables, "base_prices"),
        price_list,
        lambda stream: maintain_price_list(stream, price_list),
    )
    return price_list.read()

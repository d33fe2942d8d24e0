"""Split each line's revenue into base revenue and the markup above the base price.

Sums treat null as 0. Products and quotients propagate null, so a line without a base price has null base
revenue and markup, rather than a markup equal to its full amount.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import AMOUNT_TYPE, add, or_zero, multiply, exclude_vat
from marginbook.operators.joins import join_lookup, broadcast_if_small
from marginbook.policy import DEFAULT_POLICY, Policy


def with_restored_revenue(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add back the cross-period adjustments and offset expenses that were netted on the invoice."""
    return lines.withColumns(
        {
            "restored_revenue": add("net_amount", "net_amount_adj").cast(AMOUNT_TYPE),
            "pre_offset_amount": add("gross_amount", "offset_amount").cast(AMOUNT_TYPE),
        }
    ).withColumn("pre_offset_ex_tax", exclude_vat("pre_offset_amount", policy.vat_rate))


def with_base_revenue(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add revenue at the base price: including tax, excluding tax, adjusted, and factored for the margin."""
    return (
        lines.withColumn("base_amount", multiply("qty", "unit_base_price"))
        .withColumns(
            {
                "base_revenue": exclude_vat("base_amount", policy.vat_rate),
                "base_revenue_factored": multiply(
                    policy.base_revenue_factor, "base_amount"
                ),
            }
        )
        .withColumn(
            "base_revenue_total",
            add("base_revenue", "base_revenue_adj").cast(AMOUNT_TYPE),
        )
    )


def with_markup_revenue(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the markup invoiced above the base amount: including tax, excluding tax, and adjusted."""
    return (
        lines.withColumn(
            "markup_amount",
            (or_zero("pre_offset_amount") - F.col("base_amount")).cast(AMOUNT_TYPE),
        )
        .withColumn("markup_revenue", exclude_vat("markup_amount", policy.vat_rate))
        .withColumn(
            "markup_revenue_total",
            add("markup_revenue", "markup_revenue_adj").cast(AMOUNT_TYPE),
        )
    )


def with_two_invoice_revenue(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify the markup as home or away revenue under the two-invoice scheme. Unknown provinces count as away."""
    is_home = F.col("province").isin(*policy.home_provinces)
    markup = F.col("markup_revenue")
    return (
        lines.withColumns(
            {
                "two_inv_home_revenue": F.when(is_home, markup).otherwise(0),
                "two_inv_away_revenue": F.when(is_home, 0).otherwise(markup),
            }
        )
        .withColumn(
            "two_inv_away_total",
            add("two_inv_away_revenue", "two_inv_away_adj").cast(AMOUNT_TYPE),
        )
        .withColumn(
            "two_inv_revenue_total",
            add("two_inv_away_total", "two_inv_home_revenue").cast(AMOUNT_TYPE),
        )
    )


def with_two_invoice_rate(rows: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Add the `two_invoice_rate` for each row's period, or null if the period has no rate."""
    return join_lookup(
        rows,
        broadcast_if_small(fee_rates.select("period", "two_invoice_rate")),
        ["period"],
    )


def with_two_invoice_fee(lines: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Add the distributor's fee on two-invoice revenue. The final fee is initialized to the calculated fee."""
    return (
        with_two_invoice_rate(lines, fee_rates)
        .withColumn(
            "two_inv_fee_calc", multiply("two_inv_revenue_total", "two_invoice_rate")
        )
        .withColumn("two_inv_fee_final", F.col("two_inv_fee_calc"))
        .drop("two_invoice_rate")
    )

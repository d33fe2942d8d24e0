"""SQL fragments shared by the jobs' reference queries.

The queries use the DuckDB dialect and read the input tables by name. They favour simplicity over
scalability and hard-code their constants, so that they serve as an independent check
on the Spark implementation rather than a copy of it.
"""

GENERIC = "'普药非新特药'"
SPECIALTY = "'新特药'"
HOME_PROVINCES = "('四川省', '重庆市')"
ALLOCATED_POOL_KINDS = "('cross', 'catchup')"
SOURCE_LINES = "(SELECT DISTINCT * FROM source_lines)"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def null_safe_add(*terms: str) -> str:
    """Return SQL that adds the terms, treating null as 0."""
    return "(" + " + ".join(f"coalesce({term}, 0)" for term in terms) + ")"


def sum_or_zero(expr: str) -> str:
    """Return SQL for an aggregate sum that defaults to 0 when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)"


def product(left: str, right: str) -> str:
    """Return SQL for a product rounded to eight decimal places."""
    return f"round(({left}) * ({right}), 8)"


def to_scaled_integer(amount: str) -> str:
    """Return SQL that scales an amount by 10^8 to an integer, since DuckDB divides decimals in floating point."""
    return f"CAST(CAST({amount} AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)"


def rounded_division(numerator: str, denominator: str) -> str:
    """Return SQL for integer division rounded half away from zero, or null for a zero divisor."""
    abs_quotient = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"CAST(sign({numerator}) * sign({denominator}) * ({abs_quotient}) AS DECIMAL(38, 0))"


def quotient(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded to eight decimal places."""
    return f"({rounded_division(f'{to_scaled_integer(numerator)} * 100000000', to_scaled_integer(denominator))} * 0.00000001)"


def exclude_tax(gross: str) -> str:
    """Return SQL that converts a gross amount to net of 13% VAT."""
    return quotient(gross, "1.13")


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for floating-point division, or null for a zero divisor."""
    return f"CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0)"


def is_valid_period(period: str) -> str:
    """Return a SQL predicate that checks for a valid YYYY-MM period and is never null."""
    return f"coalesce(regexp_full_match({period}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"


def month(period: str) -> str:
    """Return SQL that converts a period to a month index, or null if the period is invalid."""
    month_index = f"TRY_CAST({period}[1:4] AS INTEGER) * 12 + TRY_CAST({period}[6:7] AS INTEGER) - 1"
    return f"(CASE WHEN {is_valid_period(period)} THEN {month_index} END)"


def format_period(month_index: str) -> str:
    """Return SQL that formats a month index as a YYYY-MM period."""
    return f"printf('%04d-%02d', {month_index} // 12, {month_index} % 12 + 1)"


def try_cast_id(text: str) -> str:
    """Return SQL that parses a string as a 64-bit ID, or null if it is invalid."""
    return f"TRY_CAST(regexp_extract({text}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}$', 1) AS BIGINT)"


def try_cast_amount(text: str) -> str:
    """Return SQL that parses a string as a decimal amount, or null if it is invalid."""
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"TRY_CAST(regexp_extract({text}, '^{_WHITESPACE_PATTERN}({number_pattern}){_WHITESPACE_PATTERN}$', 1) AS DECIMAL(24, 8))"


def band(revenue: str, cost: str) -> str:
    """Return SQL that derives the margin band from revenue and cost."""
    abs_revenue = f"abs({null_safe_add(revenue)})"
    margin = f"(sign({revenue}) * ({null_safe_add(revenue)} - {null_safe_add(cost)}))"
    return f"""CASE WHEN {abs_revenue} = 0 OR {margin} = 0 THEN NULL
        WHEN {margin} NOT BETWEEN 0 AND {abs_revenue} THEN '负'
        WHEN {margin} * 100 < {abs_revenue} * 30 THEN '低'
        WHEN {margin} * 100 <= {abs_revenue} * 45 THEN '中'
        ELSE '高' END"""


def join_prior_price(period: str, item: str, customer: str, by_customer: str) -> str:
    """Return a lateral join, aliased `price`, to the latest matching price in the month before a line's period."""
    return f"""LEFT JOIN LATERAL (
        SELECT p.price_id, p.unit_base_price FROM base_prices p
        WHERE {month("p.period")} = {month(period)} - 1 AND p.item_code = {item}
            AND ({by_customer} IS NOT TRUE OR p.customer_id = {customer})
        ORDER BY p.price_date DESC NULLS LAST, p.price_id DESC LIMIT 1
    ) price ON true"""


OTHER_EXPENSES = null_safe_add(
    "surtax", "admin_expense", "rnd_expense", "finance_expense"
)
SALES_PROFIT = f"({null_safe_add('restored_revenue')} - {null_safe_add('cogs', 'selling_expense')})"
PROFIT = f"({SALES_PROFIT} - {OTHER_EXPENSES})"
BASE_MARGIN = f"({null_safe_add('base_revenue_factored')} - {null_safe_add('cogs')})"
LATEST_MONTH = f"(SELECT max({month('period')}) FROM ledger_lines)"

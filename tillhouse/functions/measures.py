"""Money, margin and shipping time expressions. Results are computed exactly and rounded once, half away from zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import STORED_MARGIN_TYPE

REPORT_MONEY = "decimal(18,2)"
EXACT_MONEY = "decimal(20,4)"


def round_money(amount: Column) -> Column:
    """Round an amount to two decimal places, with enough precision for warehouse totals."""
    return amount.cast(REPORT_MONEY)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def from_thousandths(thousandths: Column) -> Column:
    """Convert integer thousandths to a decimal rounded to two places."""
    return round_money(thousandths * F.expr("0.001"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` to two decimal places, or null if ``denominator`` is 0.

    Decimal division already rounds its result, so rounding again can cause a double-rounding error.
    Truncating the quotient to three places avoids this.
    """
    return from_thousandths(
        F.call_function(
            "div", numerator * 100_000, F.when(denominator != 0, denominator)
        )
    )


def line_margin_thousandths() -> Column:
    """Return an order line's profit margin in integer thousandths of a percent.

    Integer division is three times as fast as decimal, and casting ten-digit amounts via double loses no digits.
    """
    profit, sales = (
        f"bigint(rint(double({column}) * 10000))" for column in ("profit", "sales")
    )
    return F.expr(f"if(sales <> 0, {profit} * 100000 div {sales}, NULL)")


def line_margin_percent() -> Column:
    """Return an order line's uncapped profit margin percentage, or null if its sales are 0."""
    return from_thousandths(line_margin_thousandths())


def with_profit_margin(lines: DataFrame) -> DataFrame:
    """Add ``profit_margin``: 0 unless sales are positive, and null if it overflows the stored type."""
    margin = F.when(F.expr("sales > 0"), line_margin_percent()).otherwise(0)
    return lines.withColumn("profit_margin", margin.try_cast(STORED_MARGIN_TYPE))


def profit_status() -> Column:
    """Classify an order line as ``Loss``, ``Break-even`` or ``Profit``. Null profit counts as ``Profit``."""
    profit = F.col("profit")
    return (
        F.when(profit < 0, "Loss").when(profit == 0, "Break-even").otherwise("Profit")
    )


def days_to_ship() -> Column:
    """Return the number of days from order to shipment, or null for unshipped orders."""
    return F.datediff("ship_date", "order_date")

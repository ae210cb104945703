"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python at execution time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.sources.schemas import MONEY_TOTAL

# Delivery targets in days: a receipt within ON_TIME_DAYS of ordering is on
# time, within AT_RISK_DAYS it is at risk, later it is a breach.
ON_TIME_DAYS = 7
AT_RISK_DAYS = 14

# Zone names in report order.
ZONES = ("on_time", "at_risk", "breach", "open")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sla_zone(lead_days: str | Column, on_time_days: int = ON_TIME_DAYS,
             at_risk_days: int = AT_RISK_DAYS) -> Column:
    """'open' without a lead time, else 'on_time', 'at_risk' or 'breach'.

    Both limits are inclusive; zero and negative lead times are on time.
    """
    lead = col(lead_days)
    return (
        F.when(lead.isNull(), F.lit("open"))
        .when(lead <= on_time_days, F.lit("on_time"))
        .when(lead <= at_risk_days, F.lit("at_risk"))
        .otherwise(F.lit("breach"))
    )


def sla_met(lead_days: str | Column, on_time_days: int = ON_TIME_DAYS) -> Column:
    """Lead time within the target; false (not null) without a lead time."""
    return F.coalesce(col(lead_days) <= on_time_days, F.lit(False))


def material_group(material_id: str | Column, missing: str | None = None) -> Column:
    """Text before the first hyphen, the whole id without one.

    A null id gives ``missing`` (null by default).
    """
    mid = col(material_id)
    group = F.substring_index(mid, "-", 1)
    if missing is None:
        return group
    return F.coalesce(group, F.lit(missing))


def unit_of_measure(material_id: str | Column, bulk_prefix: str = "RM") -> Column:
    """'KG' for bulk materials (id starts with ``bulk_prefix``), else 'EA'."""
    return F.when(col(material_id).startswith(bulk_prefix), F.lit("KG")).otherwise(F.lit("EA"))


def line_value(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact quantity times unit price; null when either is null."""
    return (col(quantity) * col(unit_price)).cast(MONEY_TOTAL)


def money_sum(c: str | Column) -> Column:
    """Sum of money, null when there is nothing to add."""
    return F.sum(col(c)).cast(MONEY_TOTAL)


def money_total(c: str | Column) -> Column:
    """Sum of money, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_TOTAL)


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(col(part).cast("double") * 100.0, col(whole).cast("double"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(col(later), col(earlier)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int")
    )


def month_text(d: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(d), "yyyy-MM")


def month_index(d: str | Column) -> Column:
    """Months since year 0, so calendar months compare as integers."""
    return F.year(col(d)) * 12 + F.month(col(d)) - 1


def month_from_index(idx: str | Column) -> Column:
    """First day of the month numbered by :func:`month_index`."""
    i = col(idx)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def scaled_decimal(amount: str | Column, power_of_ten: int, decimals: int) -> Column:
    """``amount / 10**power_of_ten`` rounded half-to-even, exactly.

    The amount is narrowed to DECIMAL(28,2) first so that the product with the
    scale factor keeps every digit, and the rounding happens once.
    """
    factor = F.lit(Decimal(1).scaleb(-power_of_ten)).cast(f"decimal({power_of_ten + 1},{power_of_ten})")
    exact = col(amount).cast("decimal(28,2)") * factor
    return F.bround(exact, decimals)


def decimal_text(value: Column, decimals: int) -> Column:
    """Plain text of a decimal with exactly ``decimals`` places."""
    return value.cast(f"decimal(38,{decimals})").cast("string")


def rounded_double_text(value: str | Column, decimals: int) -> Column:
    """A double rounded half-to-even to ``decimals`` places, as text."""
    return F.format_string(f"%.{decimals}f", F.bround(col(value), decimals))


def rupee_crore_text(amount: str | Column) -> Column:
    """'Rs-symbol' + amount in crore (10^7) with two decimals + ' Cr'."""
    return F.concat(F.lit("₹"), decimal_text(scaled_decimal(amount, 7, 2), 2), F.lit(" Cr"))


def rupee_millions_text(amount: str | Column) -> Column:
    """Rupee sign + amount in millions with one decimal + 'M'."""
    return F.concat(F.lit("₹"), decimal_text(scaled_decimal(amount, 6, 1), 1), F.lit("M"))


def compact_rupees(amount: str | Column) -> Column:
    """Compact axis label: whole crore ('Cr'), millions ('M') or thousands ('K').

    The magnitude test uses the exact amount, before rounding, so 999,999
    reads '1000K'.  The sign is kept.
    """
    x = col(amount)
    magnitude = F.abs(x)

    def whole(power: int) -> Column:
        return decimal_text(scaled_decimal(x, power, 0), 0)

    text = (
        F.when(magnitude >= 10_000_000, F.concat(whole(7), F.lit("Cr")))
        .when(magnitude >= 1_000_000, F.concat(whole(6), F.lit("M")))
        .otherwise(F.concat(whole(3), F.lit("K")))
    )
    return F.when(x.isNull(), F.lit(None)).otherwise(F.concat(F.lit("₹"), text))

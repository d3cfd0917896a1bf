"""Cleaning rules for landed order and customer records.

Each rule is a Column expression built from Spark built-ins.  The rules are
deliberately literal: ``trim`` removes spaces only (a leading tab survives and
makes the status unknown), unknown statuses are kept, and bad numbers turn
into NULL instead of failing the job (``try_cast`` under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lakeshore.functions.calendar import utc_date
from lakeshore.functions.money import MONEY, to_money

# Order statuses that count as valid for the quality flag, in lifecycle order.
VALID_ORDER_STATUSES = ("PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")

# Value segments by lifetime revenue: (lower bound inclusive, segment), highest first;
# anything below the last bound, NULL included, is BRONZE.
VALUE_SEGMENTS = ((10000, "PLATINUM"), (1000, "GOLD"), (100, "SILVER"))
DEFAULT_SEGMENT = "BRONZE"


def clean_price(raw: Column) -> Column:
    """DECIMAL(18,4) half-up, then negatives to NULL; zero is valid."""
    price = to_money(raw)
    return F.when(price >= 0, price)


def clean_quantity(raw: Column) -> Column:
    """Negatives to NULL, then INT; zero is valid."""
    return F.when(raw >= 0, raw.try_cast("int"))


def total_amount(quantity: Column, price: Column) -> Column:
    """quantity x price at four places; NULL if either is NULL or on overflow."""
    return (quantity.cast(DecimalType(10, 0)) * price).try_cast(MONEY)


def normalize_status(raw: Column) -> Column:
    """Upper-case with leading and trailing spaces removed (tabs are kept)."""
    return F.upper(F.trim(raw))


def quality_flag(price: Column, quantity: Column, status: Column,
                 statuses: tuple[str, ...] = VALID_ORDER_STATUSES) -> Column:
    """Price and quantity present and a known status, in three-valued logic."""
    return price.isNotNull() & quantity.isNotNull() & status.isin(*statuses)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space, NULL parts skipped, ends trimmed."""
    return F.trim(F.concat_ws(" ", first, last))


def normalize_email(raw: Column) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(F.trim(raw))


def email_domain(email: Column) -> Column:
    """Text after the first '@'; '' without '@'; NULL for NULL."""
    at = F.instr(email, "@")
    return F.when(at > 0, email.substr(at + 1, F.length(email))).when(email.isNotNull(), F.lit(""))


def normalize_country(raw: Column) -> Column:
    """Trimmed, then each space-separated word capitalised (``USA`` -> ``Usa``)."""
    return F.initcap(F.trim(raw))


def country_prefix(country: Column) -> Column:
    """First two characters, upper-cased.  Not an ISO code: United States and
    United Kingdom both give ``UN``."""
    return F.upper(F.substring(country, 1, 2))


def value_segment(revenue: Column, segments=VALUE_SEGMENTS, default: str = DEFAULT_SEGMENT) -> Column:
    """Segment label from a revenue amount by descending thresholds."""
    expr = None
    for bound, label in segments:
        cond = revenue >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def order_date(order_ts: Column) -> Column:
    """UTC date of the order time."""
    return utc_date(order_ts)

"""Classify each order line as cancelled, a sale or unpaid based on its order and payment status."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from orderloom.functions.text import is_one_of
from orderloom.rules import Rules


def is_cancelled(rules: Rules) -> Column:
    """Check whether the line is cancelled, regardless of payment status."""
    return is_one_of("order_status", rules.cancelled_statuses)


def _is_paid(rules: Rules) -> Column:
    """Check whether the line is paid. A blank payment status counts as paid because legacy exports omit it."""
    return is_one_of("payment_status", (*rules.paid_statuses, ""))


def is_sale(rules: Rules) -> Column:
    """Check whether the line counts as revenue."""
    return _is_paid(rules) & ~is_cancelled(rules)


def is_unpaid(rules: Rules) -> Column:
    """Check whether the line is neither cancelled nor paid (payment pending, failed or refunded)."""
    return ~_is_paid(rules) & ~is_cancelled(rules)


def line_state(rules: Rules) -> Column:
    """Classify the line as 'cancelled', 'sale' or 'unpaid'."""
    return (
        when(is_cancelled(rules), "cancelled")
        .when(_is_paid(rules), "sale")
        .otherwise("unpaid")
    )

"""Predicates that classify transactions by customer behaviour.

String comparisons are exact and nulls never match, so the flags are never null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MCC_COLUMN = "merchant_category_code"


@dataclass(frozen=True)
class MerchantCategoryCodes:
    """Merchant category codes (MCCs) for each payment category."""

    discretionary: tuple[str, ...] = (
        "5691",
        "5732",
        "7011",
        "5812",
        "5944",
        "5945",
        "7832",
    )
    atm: tuple[str, ...] = ("6011",)
    lending: tuple[str, ...] = ("6051", "6012")
    utility: tuple[str, ...] = ("4900",)
    salary: tuple[str, ...] = ("0000",)


DEFAULT_CATEGORY_CODES = MerchantCategoryCodes()


def is_settled() -> Column:
    """Flag successful debits."""
    return _null_safe_isin("direction", "debit") & _null_safe_isin("status", "success")


def is_discretionary(codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES) -> Column:
    """Flag settled discretionary spending: dining, shopping, travel and entertainment."""
    return is_settled() & _null_safe_isin(MCC_COLUMN, *codes.discretionary)


def is_atm(codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES) -> Column:
    """Flag settled cash withdrawals, identified by transaction type or MCC."""
    return is_settled() & (
        _null_safe_isin("txn_type", "ATM") | _null_safe_isin(MCC_COLUMN, *codes.atm)
    )


def is_lending(codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES) -> Column:
    """Flag settled payments to lenders or critical-risk merchants. Requires enriched transactions."""
    return is_settled() & (
        _null_safe_isin(MCC_COLUMN, *codes.lending)
        | _null_safe_isin("merchant_risk_category", "critical")
    )


def is_utility_payment(codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES) -> Column:
    return is_settled() & _null_safe_isin(MCC_COLUMN, *codes.utility)


def is_salary(codes: MerchantCategoryCodes = DEFAULT_CATEGORY_CODES) -> Column:
    return (
        _null_safe_isin("direction", "credit")
        & _null_safe_isin("status", "success")
        & _null_safe_isin(MCC_COLUMN, *codes.salary)
    )


def is_failed_autodebit() -> Column:
    """Flag failed auto-debits (missed payments), the target event for the risk models."""
    return _null_safe_isin("txn_type", "auto_debit") & _null_safe_isin(
        "status", "failed"
    )


def is_paid_autodebit() -> Column:
    return _null_safe_isin("txn_type", "auto_debit") & _null_safe_isin(
        "status", "success"
    )


def _null_safe_isin(column_name: str, *values: str) -> Column:
    column = F.col(column_name)
    return column.isNotNull() & column.isin(*values)

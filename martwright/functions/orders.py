"""Business rules for orders and line items.

Rules are written as SQL expressions so that models and catalog views share one definition.
"""

# Maps source system status codes to business names.
ORDER_STATUSES = {"F": "fulfilled", "O": "open", "P": "partially_fulfilled"}


def decode_status(status_col: str) -> str:
    """Return SQL that maps a status code to its business name, or to null if unrecognized."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in ORDER_STATUSES.items()
    )
    return f"CASE {status_col} {cases} END"


def net_amount(price: str, discount_rate: str) -> str:
    """Return SQL for the unrounded price after discount and before tax."""
    return f"{price} * (1 - {discount_rate})"


def line_amounts(price: str, discount_rate: str, tax_rate: str) -> dict[str, str]:
    """Return SQL for a line item's five monetary amounts, keyed by column name.

    Tax applies to the discounted price. Decimal inputs lose no precision, so
    gross - discount = net and net + tax = total hold exactly.
    """
    net = net_amount(price, discount_rate)
    return {
        "gross_amount": price,
        "discount_amount": f"{price} * {discount_rate}",
        "net_amount": net,
        "tax_amount": f"{net} * {tax_rate}",
        "total_amount": f"{net} * (1 + {tax_rate})",
    }


def is_late(receipt_date: str, commit_date: str) -> str:
    """Return a SQL predicate for receipt after the commit date; null if either date is null."""
    return f"{receipt_date} > {commit_date}"

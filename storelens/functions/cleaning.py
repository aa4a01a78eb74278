"""Row-level cleaning rules for sales rows, as Spark Column expressions.

Each rule is a pure expression of one row, so it runs inside the scan's
generated code, in batch and streaming plans alike. In every rule list the
first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased gender spellings mapped to the standard value; anything else,
# NULL included, becomes "Other". Values are not trimmed first.
GENDER_SPELLINGS = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}

# Device rules: (words searched in the lower-cased text, label).
DEVICE_RULES = [
    (["mobile", "phone"], "Mobile"),
    (["tablet"], "Tablet"),
    (["desktop", "pc"], "Desktop"),
]
DEVICE_FALLBACK = "Other"

# Payment rules: (words searched in the lower-cased text, label). Text that
# matches none is kept as it is.
PAYMENT_RULES = [
    (["credit"], "Credit Card"),
    (["debit"], "Debit Card"),
    (["cash"], "Cash"),
    (["online", "pay"], "Online Payment"),
]

# Product category rules: (name fragments, category). A name matches when it
# contains a fragment, ignoring case; spaces are significant.
CATEGORY_RULES = [
    (["Lightning Cable"], "Cables"),
    (["Power Adapter20W"], "Adapters"),
    (["TypeC Cable"], "Cables"),
    (["Power Bank", "Smart Watch"], "Electronics"),
]
CATEGORY_FALLBACK = "Other"


def _first_match(text: Column, rules, fallback: Column) -> Column:
    result = None
    for words, label in rules:
        test = None
        for word in words:
            hit = text.contains(word)
            test = hit if test is None else (test | hit)
        result = F.when(test, F.lit(label)) if result is None else result.when(test, F.lit(label))
    return result.otherwise(fallback)


def normalize_gender(col: Column) -> Column:
    upper = F.upper(col)
    result = None
    for label, spellings in GENDER_SPELLINGS.items():
        test = upper.isin(*spellings)
        result = F.when(test, F.lit(label)) if result is None else result.when(test, F.lit(label))
    return result.otherwise(F.lit("Other"))


def normalize_location(col: Column) -> Column:
    """Trim spaces at both ends, then capitalise each space-separated word."""
    return F.initcap(F.trim(col))


def repaired_unit_price(unit_price: Column) -> Column:
    return F.abs(unit_price)


def repaired_quantity(quantity: Column) -> Column:
    """Quantities below one become one; NULL stays NULL."""
    return F.when(quantity < 1, F.lit(1).cast("bigint")).otherwise(quantity)


def repaired_total_price(unit_price: Column, quantity: Column) -> Column:
    """Recomputed order total; NULL when either factor is NULL or on overflow."""
    return F.try_multiply(repaired_unit_price(unit_price), repaired_quantity(quantity))


def normalize_device(col: Column) -> Column:
    return _first_match(F.lower(col), DEVICE_RULES, F.lit(DEVICE_FALLBACK))


def normalize_payment(col: Column) -> Column:
    return _first_match(F.lower(col), PAYMENT_RULES, col)


def product_category(name: Column, literal: bool = False) -> Column:
    """Category of a product name.

    With ``literal=True`` the lower-cased name is compared case-sensitively
    with the mixed-case fragments, as the legacy rule does; no name can
    match then, so every product is "Other". That mode exists to check
    parity with dimension tables built by the legacy rule.
    """
    lowered = F.lower(name)
    if literal:
        rules = CATEGORY_RULES
    else:
        rules = [([w.lower() for w in words], label) for words, label in CATEGORY_RULES]
    return _first_match(lowered, rules, F.lit(CATEGORY_FALLBACK))


def keeps_row(product_id: Column) -> Column:
    """Cleaning keeps rows that name a product; an empty id still counts."""
    return product_id.isNotNull()

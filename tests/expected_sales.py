"""Cleaned sales and the product dimension, worked out in plain Python for the tests."""

import datetime as dt
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

REPORT_DATE = dt.date(2024, 12, 1)
DAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def py_gender(value):
    upper = value.upper() if value is not None else None
    if upper in ("M", "MALE"):
        return "Male"
    if upper in ("F", "FEMALE"):
        return "Female"
    return "Other"


def py_device(value):
    lower = value.lower() if value is not None else ""
    if "mobile" in lower or "phone" in lower:
        return "Mobile"
    if "tablet" in lower:
        return "Tablet"
    if "desktop" in lower or "pc" in lower:
        return "Desktop"
    return "Other"


def py_payment(value):
    if value is None:
        return None
    lower = value.lower()
    for words, label in [(["credit"], "Credit Card"), (["debit"], "Debit Card"), (["cash"], "Cash"), (["online", "pay"], "Online Payment")]:
        if any(w in lower for w in words):
            return label
    return value


def py_location(value):
    if value is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in value.strip(" ").split(" "))


def py_category(name):
    lower = (name or "").lower()
    for words, label in [(["lightning cable", "typec cable"], "Cables"), (["power adapter20w"], "Adapters"), (["power bank", "smart watch"], "Electronics")]:
        if any(w in lower for w in words):
            return label
    return "Other"


def clean_row(row):
    price, units = row["unit_price"], row["quantity"]
    price = None if price is None else abs(price)
    units = None if units is None else max(units, 1)
    stocked, bought = row["stock_date"], row["purchase_date"]
    return row | {
        "gender": py_gender(row["gender"]),
        "location": py_location(row["location"]),
        "unit_price": price,
        "quantity": units,
        "total_price": None if price is None or units is None else price * units,
        "device_type": py_device(row["device_type"]),
        "purchasing_type": py_payment(row["purchasing_type"]),
        "days_in_stock": None if stocked is None or bought is None else (bought - stocked).days,
        "purchase_day": bought and DAYS[bought.weekday()],
        "purchase_month": bought and MONTHS[bought.month - 1],
        "purchase_year": bought and bought.year,
        "is_today_purchase": int(bought == REPORT_DATE),
    }


@lru_cache(maxsize=4)
def clean_tables(raw_path):
    """(clean_sales, product_categories) for the raw sales at ``raw_path``."""
    raw = pq.read_table(raw_path)
    rows = [clean_row(r) for r in raw.to_pylist() if r["product_id"] is not None]
    numbers = [(c, pa.int32()) for c in ("days_in_stock", "purchase_year", "is_today_purchase")]
    names = [(c, pa.string()) for c in ("purchase_day", "purchase_month")]
    extra = dict(numbers + names)
    order = ["days_in_stock", "purchase_day", "purchase_month", "purchase_year", "is_today_purchase"]
    clean = pa.Table.from_pylist(rows, pa.schema(list(raw.schema) + [pa.field(c, extra[c]) for c in order]))
    products = sorted({(r["product_id"], r["product_name"]) for r in rows}, key=str)
    dimension = [{"product_id": i, "product_name": n, "product_category": py_category(n)} for i, n in products]
    return clean, pa.Table.from_pylist(dimension, pa.schema([(c, pa.string()) for c in ("product_id", "product_name", "product_category")]))

"""A plain-Python replay of the create-product endpoint, one request at a time in arrival
order: the brute-force statement of what bulk onboarding must return."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

REQUIRED = ("name", "sku", "price", "warehouse_id")
DECIMAL_TEXT = re.compile(r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$")
INTEGER_TEXT = re.compile(r"^[+-]?[0-9]+$")
MAX_PRICE = Decimal("9999999999.99")


class Invalid(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise Invalid(name)


def parse(body):
    try:
        data = json.loads(body, object_pairs_hook=_no_repeats, parse_constant=_reject_constant)
    except (Invalid, ValueError, TypeError):
        return None
    if not isinstance(data, dict) or not data:
        return None
    return data


def text_of(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def integer(value):
    """(valid, integer) with numbers truncated, booleans as 0/1 and integral text."""
    if isinstance(value, bool):
        return True, int(value)
    if isinstance(value, int):
        return True, value
    if isinstance(value, float):
        return (True, int(value)) if value == value and abs(value) != float("inf") else (False, None)
    if isinstance(value, str) and INTEGER_TEXT.match(value.strip()):
        return True, int(value.strip())
    return False, None


def price_of(value):
    """(valid, Decimal) as the endpoint coerces a price."""
    if isinstance(value, bool) or value is None or isinstance(value, (dict, list)):
        return False, None
    if isinstance(value, (int, float)):
        return True, Decimal(str(value))
    text = value.strip()
    if not DECIMAL_TEXT.match(text):
        return False, None
    return True, Decimal(text)


def classify_one(body, warehouses, catalogue, created, scope="global"):
    """(reason, fields) of one request given the state before it."""
    data = parse(body)
    if data is None:
        return "INVALID_BODY", None
    if any(f not in data for f in REQUIRED):
        return "MISSING_FIELDS", None
    name = (text_of(data["name"]) or "").strip()
    if not name:
        return "EMPTY_NAME", None
    sku = (text_of(data["sku"]) or "").strip().upper()
    if not sku:
        return "EMPTY_SKU", None
    ok, price = price_of(data["price"])
    if not ok:
        return "INVALID_PRICE", None
    if not price > 0:
        return "NON_POSITIVE_PRICE", None
    ok, warehouse = integer(data["warehouse_id"])
    if not ok or warehouse <= 0:
        return "INVALID_WAREHOUSE_ID", None
    ok, quantity = integer(data.get("initial_quantity", 0))
    if not ok:
        return "INVALID_QUANTITY", None
    if quantity < 0:
        return "NEGATIVE_QUANTITY", None
    if warehouse not in warehouses:
        return "WAREHOUSE_NOT_FOUND", None
    company = warehouses[warehouse]
    key = sku if scope == "global" else (company, sku)
    if key in catalogue or key in created:
        return "DUPLICATE_SKU", None
    rounded = price.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if price.is_finite() else None
    if (len(name) > 255 or len(sku) > 100 or rounded is None or rounded > MAX_PRICE
            or quantity > 2_147_483_647):
        return "OUT_OF_RANGE", None
    created.add(key)
    return "CREATED", {"company_id": company, "sku": sku, "warehouse_id": warehouse,
                       "price": rounded, "quantity": quantity, "name": name}


def replay(requests, warehouses, products, scope="global"):
    """Outcomes per request_seq; `requests` are (request_seq, body) pairs, copies allowed."""
    bodies = {}
    for seq, body in requests:
        bodies.setdefault(seq, body)
    catalogue = {sku if scope == "global" else (company, sku) for company, sku in products}
    created: set = set()
    return {seq: classify_one(bodies[seq], warehouses, catalogue, created, scope)
            for seq in sorted(bodies)}

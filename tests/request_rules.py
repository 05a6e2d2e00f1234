"""A plain-Python statement of the request parsing and validation rules.

Used as an independent second implementation to check the Spark operators
row by row.
"""

from __future__ import annotations

import json
import math
import re

FIELDS = [
    ("Gender", None, "gender", "string"),
    ("Age", None, "age", "integer"),
    ("Customer Type", "customer_type", "customer_type", "string"),
    ("Type of Travel", "type_of_travel", "type_of_travel", "string"),
    ("Class", None, "travel_class", "string"),
    ("Flight Distance", "flight_distance", "flight_distance", "integer"),
    ("arrival_delay_log", None, "arrival_delay_log", "number"),
    ("departure_delay_log", None, "departure_delay_log", "number"),
]
ALLOWED = {
    "Gender": {"Female", "Male"},
    "Customer Type": {"First-time", "Returning"},
    "Type of Travel": {"Business", "Personal"},
    "Class": {"Business", "Economy", "Economy Plus"},
}
RANGES = {"Age": (1, 120), "Flight Distance": (1, 10000),
          "arrival_delay_log": (0.0, 10.0), "departure_delay_log": (0.0, 10.0)}
_MISSING = object()


def parse_body(body):
    """(parsed, {column: value}, {column: present})."""
    if body is None:
        return False, {}, {}
    try:
        obj = json.loads(body)
    except ValueError:
        return False, {}, {}
    if not isinstance(obj, dict):
        return False, {}, {}
    values, present = {}, {}
    for name, alias, out, kind in FIELDS:
        v = obj.get(name, _MISSING)
        if v is _MISSING and alias:
            v = obj.get(alias, _MISSING)
        present[out] = v is not _MISSING and v is not None
        values[out] = None
        if not present[out]:
            continue
        if kind == "string":
            values[out] = v if isinstance(v, str) else None
        elif kind == "integer":
            if isinstance(v, bool):
                values[out] = None
            elif isinstance(v, int):
                values[out] = v if -2**63 <= v < 2**63 else None
            elif isinstance(v, float):
                values[out] = int(v) if math.isfinite(v) and v == math.floor(v) and abs(v) < 2**63 else None
            elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
                n = int(v)
                values[out] = n if -2**63 <= n < 2**63 else None
        else:
            values[out] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return True, values, present


def errors(body):
    parsed, values, present = parse_body(body)
    if not parsed:
        return ["body:malformed"]
    out = []
    for name, _, col, _ in FIELDS:
        v = values[col]
        if not present[col]:
            out.append(f"{name}:missing")
        elif v is None:
            out.append(f"{name}:type")
        elif name in ALLOWED and v not in ALLOWED[name]:
            out.append(f"{name}:value")
        elif name in RANGES:
            lo, hi = RANGES[name]
            if (isinstance(v, float) and math.isnan(v)) or v < lo or v > hi:
                out.append(f"{name}:range")
    return sorted(out)

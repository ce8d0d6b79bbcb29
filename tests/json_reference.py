"""A plain-Python reading of the export rules, used to check the Spark loaders row by row.

It follows the written rules for each field with Python's ``json`` module and
no Spark at all, on the driver, for small test tables only.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1)
NANOSECOND_CLOCK = (-9_223_372_036_854, 9_223_372_036_854)
TIMESTAMP_YEARS = (-62_135_596_800_000, 253_402_300_799_999)


def _reject_constant(name):
    raise ValueError(name)


def parse_object(doc):
    """The document as a dict when it is exactly one JSON object, else None."""
    if doc is None:
        return None
    try:
        value = json.loads(doc, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _millis(v, limits=NANOSECOND_CLOCK):
    if not _is_number(v) or not limits[0] <= v <= limits[1]:
        return None
    return EPOCH + timedelta(microseconds=int(v * 1000))


def wrapped_date(v, limits=NANOSECOND_CLOCK):
    if isinstance(v, dict) and "$date" in v:
        return _millis(v["$date"], limits)
    return None


def any_date(v):
    return wrapped_date(v) if isinstance(v, dict) else _millis(v)


def string(v):
    return v if isinstance(v, str) else None


def object_id(v, objects_as_text):
    if isinstance(v, dict) and isinstance(v.get("$oid"), str):
        return v["$oid"]
    if isinstance(v, str):
        return v
    if _is_number(v) or isinstance(v, bool):
        return compact(v)
    if isinstance(v, (dict, list)) and objects_as_text:
        return compact(v)
    return None


def user_row(line_no, doc):
    obj = parse_object(doc)
    if obj is None:
        return None
    profile = obj.get("profile")
    return (
        line_no,
        object_id(obj.get("_id"), True),
        obj.get("active") if isinstance(obj.get("active"), bool) else None,
        any_date(obj.get("createdDate")),
        wrapped_date(obj.get("lastLogin")),
        string(obj.get("role")),
        string(obj.get("signUpSource")),
        string(obj.get("state")),
        compact(profile) if isinstance(profile, (dict, list)) else None,
    )


RECEIPT_DATES = ["createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "purchaseDate"]


def receipt_row(line_no, doc):
    obj = parse_object(doc)
    if obj is None:
        return None
    items = obj.get("rewardsReceiptItemList")

    def number(key):
        return float(obj[key]) if _is_number(obj.get(key)) else None

    row = {
        "_id": object_id(obj.get("_id"), False),
        "bonusPointsEarned": number("bonusPointsEarned"),
        "bonusPointsEarnedReason": string(obj.get("bonusPointsEarnedReason")),
        "pointsEarned": string(obj.get("pointsEarned")),
        "purchasedItemCount": number("purchasedItemCount"),
        "rewardsReceiptItemList": None if items is None else compact(items),
        "rewardsReceiptStatus": string(obj.get("rewardsReceiptStatus")),
        "totalSpent": string(obj.get("totalSpent")),
        "userId": string(obj.get("userId")),
    }
    for f in RECEIPT_DATES:
        row[f] = wrapped_date(obj.get(f), TIMESTAMP_YEARS)
    return (line_no, *[row[k] for k in sorted(row)])

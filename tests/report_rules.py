"""Plain-Python statement of the report loading rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

AS_OF = dt.date(2025, 1, 15)
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
ABSENT = object()


def _date(v):
    if v is ABSENT or v is None or v == "":
        return AS_OF, False
    text = v if isinstance(v, str) else json.dumps(v)
    m = DATE.match(text.split("T", 1)[0])
    if not m:
        return None, True
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3])), False
    except ValueError:
        return None, True


def _amount(v):
    if v is ABSENT or v is None or v == "":
        return Decimal("0.00"), False
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, str):
        if not PLAIN.match(v):
            return None, True
        v = Decimal(v)
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), False


def _text(v, absent):
    if v is ABSENT:
        return absent
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def load_report(payload: str):
    """(reason, line_no, items) for one payload; items are dicts of ledger fields."""
    try:
        doc = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return "bad_json", None, []
    if not isinstance(doc, dict) or "data" not in doc:
        return None, None, []
    data = doc["data"]
    if not isinstance(data, dict):
        return "no_data", None, []
    items = data.get("reportData")
    if not isinstance(items, list):
        return None, None, []
    out = []
    for pos, it in enumerate(items, 1):
        if not isinstance(it, dict):
            return "not_object", pos, []
        def g(k, it=it):
            return it.get(k, ABSENT)
        if g("accountCode") is None or g("accountName") is None:
            return "null_account", pos, []
        d, bad = _date(g("receiptDate"))
        if bad:
            return "bad_date", pos, []
        a, bad = _amount(g("amount"))
        if bad:
            return "bad_amount", pos, []
        out.append(dict(line_no=pos, tx_date=d, month=d.replace(day=1),
                        account_code=_text(g("accountCode"), ""), account_name=_text(g("accountName"), ""),
                        coa_code=_text(g("code"), ""), coa_name=_text(g("name"), ""),
                        description=_text(g("description"), ""),
                        customer_name=_text(g("customerName"), None), amount=a))
    return None, None, out

"""Reading report payloads: JSON text -> variant -> typed ledger-line fields.

Payloads are parsed to Spark's VariantType, which keeps what ``from_json`` loses:
an absent key and a JSON ``null`` differ, a numeric string stays a string, and big
numbers keep every digit. Items are exploded from the report's row and typed in one
generated-code projection; a report is one value and is handled by one task.

Item fields and their defaults:

==============  ================  ============  =====================
JSON key        column            key absent    JSON null
==============  ================  ============  =====================
receiptDate     tx_date, month    ``as_of``     ``as_of``
accountCode     account_code      ''            report invalid
accountName     account_name      ''            report invalid
code            coa_code          ''            NULL
name            coa_name          ''            NULL
description     description       ''            NULL
customerName    customer_name     NULL          NULL
amount          amount            0.00          0.00
==============  ================  ============  =====================

``''`` as a date also means ``as_of`` and ``''`` as an amount means 0.00.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_KEYS = ("accountCode", "accountName", "code", "name", "description", "receiptDate",
             "amount", "customerName")

#: Numeric text accepted as an amount: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: A date with a one- or two-digit month and day.
PLAIN_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

DEFAULT_AS_OF = _dt.date(2025, 1, 15)

_ITEM_STRUCT = "struct<" + ", ".join(f"`{k}`: variant" for k in ITEM_KEYS) + ">"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def strict_json(text: Column) -> Column:
    """The text as a variant; NULL unless the whole text is one JSON value.

    The parser stops after the first value, so the text is read as the first of two list
    elements. The second is the text's own hash, which the text cannot hold: anything after
    the value breaks the list or puts something else in its place.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def parse_payload(payload: Column) -> Column:
    """The payload text as a variant; NULL when it is not valid JSON."""
    return strict_json(payload)


def wrapped(payload: Column) -> Column:
    """The payload as the first of two fields, the second being its hash, so that text after it breaks or changes the object."""
    return F.concat(F.lit('{"p":'), payload, F.lit(',"end":'), F.xxhash64(payload).cast("string"), F.lit("}"))


def is_whole_json(payload: Column) -> Column:
    """True when the payload is one JSON value, whatever its size."""
    two = F.json_object_keys(wrapped(payload)) == F.array(F.lit("p"), F.lit("end"))
    return F.coalesce(two & (F.get_json_object(wrapped(payload), "$.end") == F.xxhash64(payload).cast("string")), F.lit(False))


def oversized_reason(payload: Column) -> Column:
    """``report_level_reason`` for a payload that does not fit one variant, read without building one."""
    data = typed_payload(payload, "struct<reportData: string>")
    given = F.array_contains(F.json_object_keys(payload), "data")
    unread = data["reportData"].startswith("[") & oversized_items(payload).isNull()
    return (F.when(~is_whole_json(payload) | unread, F.lit(REASON_CODES["bad_json"]))
            .when(given & data.isNull(), F.lit(REASON_CODES["no_data"])))


def typed_payload(payload: Column, data_type: str) -> Column:
    """The ``data`` value read as ``data_type``, strings of any length included."""
    read = F.from_json(wrapped(payload), f"p struct<data: {data_type}>, end bigint", {"maxStringLen": str(2**31 - 1)})
    return read["p"]["data"]


def oversized_items(payload: Column) -> Column:
    """``report_items`` for a payload that does not fit one variant: each item is a variant of its own."""
    return typed_payload(payload, "struct<reportData: array<variant>>")["reportData"]


def company_info(payload: Column) -> Column:
    """Name and business model at ``data.companyInfo`` as variants; NULL without valid JSON or an object there."""
    block, doc = "struct<companyName: variant, businessModelName: variant>", parse_payload(payload)
    oversized = F.when(is_whole_json(payload), typed_payload(payload, f"struct<companyInfo: {block}>")["companyInfo"])
    return F.when(doc.isNull(), oversized).otherwise(F.try_variant_get(doc, "$.data.companyInfo", block))


def report_data(doc: Column) -> Column:
    """The ``data`` value (a variant), NULL when the key is absent."""
    return F.try_variant_get(doc, "$.data", "variant")


def is_json_object(v: Column) -> Column:
    """True when the variant holds a JSON object (casting to any struct succeeds only then)."""
    return F.try_variant_get(v, "$", "struct<`__probe`: variant>").isNotNull()


def report_items(doc: Column) -> Column:
    """``data.reportData`` as ``array<variant>``; NULL when absent, null or not a list."""
    return F.try_variant_get(doc, "$.data.reportData", "array<variant>")


#: Reasons a report cannot be loaded, in the order they are checked. Report-level
#: reasons come first; item-level ones are tested per item in this order.
REASONS = ("bad_json", "no_data", "not_object", "null_account", "bad_date", "bad_amount")
REASON_CODES = {r: i + 1 for i, r in enumerate(REASONS)}


def reason_name(code: Column) -> Column:
    """The reason text of a reason code."""
    return F.try_element_at(F.array(*[F.lit(r) for r in REASONS]), code.cast("int"))


def report_level_reason(doc: Column) -> Column:
    """Code of ``bad_json`` or ``no_data`` when the payload itself cannot be loaded."""
    data = report_data(doc)
    return (F.when(doc.isNull(), F.lit(REASON_CODES["bad_json"]))
            .when(data.isNotNull() & (F.is_variant_null(data) | ~is_json_object(data)),
                  F.lit(REASON_CODES["no_data"])))


def _text(v: Column) -> Column:
    """Text of a variant: strings as they are, other values as JSON text; NULL for null."""
    return F.when(F.is_variant_null(v), F.lit(None)).otherwise(F.try_variant_get(v, "$", "string"))


def _absent_default(v: Column, default) -> Column:
    """Key absent -> default; JSON null -> NULL; else the text."""
    return F.when(v.isNull(), F.lit(default)).otherwise(_text(v))


def item_pieces(f: Column) -> list[Column]:
    """First step of typing an item: every variant lookup, done once (``f`` = item_fields).

    Returns named columns: is_object, null_account, receipt text, amount type and text,
    and the text fields with their absent/null defaults.
    """
    return [
        f.isNotNull().alias("is_object"),
        (F.is_variant_null(f["accountCode"]) | F.is_variant_null(f["accountName"])).alias("null_account"),
        _text(f["receiptDate"]).alias("_rd"),
        (f["amount"].isNull() | F.is_variant_null(f["amount"])).alias("_a_missing"),
        F.schema_of_variant(f["amount"]).alias("_a_type"),
        _text(f["amount"]).alias("_a_text"),
        F.try_variant_get(f["amount"], "$", "decimal(18,2)").alias("_a_num"),
        _absent_default(f["accountCode"], "").alias("account_code"),
        _absent_default(f["accountName"], "").alias("account_name"),
        _absent_default(f["code"], "").alias("coa_code"),
        _absent_default(f["name"], "").alias("coa_name"),
        _absent_default(f["description"], "").alias("description"),
        _text(f["customerName"]).alias("customer_name"),
    ]


def typed_item(as_of=None) -> list[Column]:
    """Second step: dates, amounts and the first failing rule from ``item_pieces`` columns."""
    as_of_col = F.lit(as_of or DEFAULT_AS_OF).cast("date")
    rd = F.col("_rd")
    day = F.substring_index(rd, "T", 1)
    parsed_date = F.when(day.rlike(PLAIN_DATE), F.try_to_date(day, "yyyy-M-d"))
    date_given = rd.isNotNull() & (rd != "")
    bad_date = date_given & parsed_date.isNull()
    atext = F.col("_a_text")
    is_str = F.col("_a_type") == "STRING"
    empty_str = is_str & (atext == "")
    str_amount = F.when(is_str & atext.rlike(PLAIN_DECIMAL), atext.try_cast("decimal(18,2)"))
    num_amount = F.when(F.col("_a_type").rlike(_NUMERIC_TYPES), F.col("_a_num"))
    zero = F.lit(0).cast("decimal(18,2)")
    amount = F.when(F.col("_a_missing") | empty_str, zero).otherwise(F.coalesce(str_amount, num_amount))
    reason = (F.when(~F.col("is_object"), F.lit(REASON_CODES["not_object"]))
              .when(F.col("null_account"), F.lit(REASON_CODES["null_account"]))
              .when(bad_date, F.lit(REASON_CODES["bad_date"]))
              .when(amount.isNull(), F.lit(REASON_CODES["bad_amount"])))
    return [
        F.col("is_object"), reason.alias("reason_code"),
        F.when(date_given, parsed_date).otherwise(as_of_col).alias("tx_date"),
        "account_code", "account_name", "coa_code", "coa_name", "description", "customer_name",
        amount.alias("amount"),
    ]


def item_fields(item: Column) -> Column:
    """The eight item keys of one ``reportData`` element as variants; NULL when not an object."""
    return F.try_variant_get(item, "$", _ITEM_STRUCT)

"""Display text for Turkish and English reports: month labels, lira amounts, percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Turkish month names, January to December.
MONTHS_TR = ("Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran", "Temmuz", "Ağustos",
             "Eylül", "Ekim", "Kasım", "Aralık")
# English month names, January to December.
MONTHS_EN = ("January", "February", "March", "April", "May", "June", "July", "August",
             "September", "October", "November", "December")


def month_label_tr(d: Column) -> Column:
    """``Eylül 2024`` for any date in September 2024."""
    names = F.array(*[F.lit(m) for m in MONTHS_TR])
    return F.concat_ws(" ", F.element_at(names, F.month(d)), F.year(d).cast("string"))


def month_label_en(d: Column) -> Column:
    """``September 2024`` for any date in September 2024."""
    names = F.array(*[F.lit(m) for m in MONTHS_EN])
    return F.concat_ws(" ", F.element_at(names, F.month(d)), F.year(d).cast("string"))


def amount_text(amount: Column) -> Column:
    """Compact lira text without sign: ``1.2M TL``, ``82k TL``, ``500 TL``.

    The magnitude is rounded half to even on the exact decimal, so 1500 gives ``2k TL``
    and 1250000 gives ``1.2M TL``.
    """
    a = F.abs(amount.cast("decimal(18,2)"))
    millions = F.bround(a / F.lit(1000000), 1).cast("decimal(20,1)").cast("string")
    thousands = F.bround(a / F.lit(1000), 0).cast("decimal(20,0)").cast("string")
    units = F.bround(a, 0).cast("decimal(20,0)").cast("string")
    return (F.when(a.isNull(), F.lit(None))
            .when(a >= 1000000, F.concat(millions, F.lit("M TL")))
            .when(a >= 1000, F.concat(thousands, F.lit("k TL")))
            .otherwise(F.concat(units, F.lit(" TL"))))


def amount_text_or_dash(amount: Column) -> Column:
    """Amount text, or ``-`` when the amount is missing or zero."""
    return F.when(amount.isNull() | (amount == 0), F.lit("-")).otherwise(amount_text(amount))


def double_or_null(amount: Column) -> Column:
    """The amount as a double, NULL when missing or zero (how views show an empty value)."""
    return F.when(amount.isNull() | (amount == 0), F.lit(None)).otherwise(amount.cast("double"))


def rounded_or_null(x: Column, places: int) -> Column:
    """Half-to-even rounding for display; NULL and zero both show as NULL."""
    return F.when(x.isNull() | (x == 0), F.lit(None).cast("double")).otherwise(
        F.bround(x.cast("double"), places))


def percent_text(x: Column) -> Column:
    """``%166.7`` from a percent change rounded to one place, ``N/A`` when NULL or zero."""
    r = rounded_or_null(x, 1)
    return F.when(r.isNull(), F.lit("N/A")).otherwise(F.concat(F.lit("%"), F.format_string("%.1f", r)))


def signal_text(x: Column, places: int = 1, suffix: str = "%") -> Column:
    """``12.3%`` or ``2.05`` for a detection signal; ``N/A`` when it is missing."""
    fmt = f"%.{places}f" + suffix.replace("%", "%%")
    return F.when(x.isNull(), F.lit("N/A")).otherwise(F.format_string(fmt, F.bround(x.cast("double"), places)))


def file_slug(name: Column) -> Column:
    """Lower-case name with each character that is neither a word character nor - turned into _."""
    return F.regexp_replace(F.lower(name), r"(?U)[^\w\-]", "_")


def amount_text_sql(col: str) -> str:
    """Reference SQL (DuckDB) for ``amount_text``: half-to-even on the exact decimal."""
    a = f"ABS(CAST({col} AS DECIMAL(18,2)))"
    return (f"CASE WHEN {col} IS NULL THEN NULL "
            f"WHEN {a} >= 1000000 THEN CAST(ROUND_EVEN(CAST({a} AS DECIMAL(38,8)) / 1000000, 1) AS DECIMAL(20,1))::VARCHAR || 'M TL' "
            f"WHEN {a} >= 1000 THEN CAST(ROUND_EVEN(CAST({a} AS DECIMAL(38,8)) / 1000, 0) AS DECIMAL(20,0))::VARCHAR || 'k TL' "
            f"ELSE CAST(ROUND_EVEN({a}, 0) AS DECIMAL(20,0))::VARCHAR || ' TL' END")


def month_label_tr_sql(col: str) -> str:
    """Reference SQL (DuckDB) for ``month_label_tr``."""
    names = ", ".join(f"'{m}'" for m in MONTHS_TR)
    return f"([{names}])[month({col})] || ' ' || year({col})::VARCHAR"

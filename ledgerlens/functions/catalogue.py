"""The metric catalogue: which ledger lines make up each monthly KPI.

A metric is a named SQL predicate over one ledger line. A line may match several
metrics (a ``1.1.x`` local-sales line counts in ``net_sales`` and ``local_sales``).
New metrics are added by appending a definition; KPIs are stored in long form, so a
new metric adds rows, not columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MetricDefinition:
    name: str
    description: str
    sql_filter: str
    is_revenue: bool = False
    name_tr: str | None = None

    def predicate(self) -> Column:
        """The metric's SQL predicate as a Column."""
        return F.expr(self.sql_filter)


# The 14 catalogue metrics with their predicates and Turkish display names.
# Predicates are kept verbatim, including the spelling "Commision"; ILIKE ignores
# case but does not fold accents, so "DANIŞMAN" does not match "%DANISMAN%".
CATALOGUE: tuple[MetricDefinition, ...] = (
    MetricDefinition("net_sales", "Net sales: every account under 1.1 (returns not subtracted)",
                     "account_code LIKE '1.1%'", True, "net satışlar"),
    MetricDefinition("local_sales", "Domestic sales", "account_name = 'Local Sales'", True,
                     "yurtiçi satışlar"),
    MetricDefinition("global_sales", "Export sales", "account_name = 'Global Sales'", True,
                     "yurtdışı satışlar"),
    MetricDefinition("returns", "Sales returns", "account_name = 'Returns (-)'", True,
                     "satış iadeleri"),
    MetricDefinition("advisory_expense", "Advisory and consulting expense",
                     "account_name = 'Advisory' OR coa_name ILIKE '%DANISMAN%'", False,
                     "danışmanlık giderleri"),
    MetricDefinition("software_expense", "Software expense", "account_name = 'Software'", False,
                     "yazılım giderleri"),
    MetricDefinition("payroll", "Payroll and personnel expense",
                     "account_name = 'Payroll' OR account_name ILIKE '%Personnel%'", False,
                     "personel giderleri"),
    MetricDefinition("marketing", "Marketing expense", "account_name = 'Marketing'", False,
                     "pazarlama giderleri"),
    MetricDefinition("hospitality", "Hospitality expense", "account_name = 'Hospitality'", False,
                     "temsil ağırlama giderleri"),
    MetricDefinition("office_rent", "Office rent", "account_name = 'Office Rent'", False,
                     "kira giderleri"),
    MetricDefinition("car_expenses", "Car expenses", "account_name = 'Car Expenses'", False,
                     "araç giderleri"),
    MetricDefinition("food_expenses", "Food expenses", "account_name = 'Food Expenses'", False,
                     "yemek giderleri"),
    MetricDefinition("travel_expenses", "Travel expenses", "account_name = 'Travel'", False,
                     "seyahat giderleri"),
    MetricDefinition("interest_income", "Commission and interest income",
                     "account_name = 'Commision & Interest Income'", True, "faiz gelirleri"),
)

# Turkish names of the two derived totals.
TOTAL_NAMES_TR = {"total_revenue": "toplam gelir", "total_expenses": "toplam giderler"}

#: KPIs summed into total_revenue; net_sales is added to its own parts on purpose.
REVENUE_TOTAL_PARTS = ("net_sales", "local_sales", "global_sales", "interest_income")
#: KPIs summed into total_expenses.
EXPENSE_TOTAL_PARTS = (
    "advisory_expense", "software_expense", "payroll", "marketing", "hospitality",
    "office_rent", "car_expenses", "food_expenses", "travel_expenses",
)


def metric_names(catalogue=CATALOGUE) -> list[str]:
    """Names of the catalogue metrics, in catalogue order."""
    return [m.name for m in catalogue]


def metric_name_tr_map(catalogue=CATALOGUE) -> dict[str, str]:
    """Turkish display name per metric name, the two totals included."""
    names = {m.name: m.name_tr for m in catalogue if m.name_tr}
    names.update(TOTAL_NAMES_TR)
    return names


def metric_name_tr(name_col: Column, catalogue=CATALOGUE) -> Column:
    """Turkish label of a metric name; names without one pass through."""
    pairs = []
    for k, v in metric_name_tr_map(catalogue).items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), name_col), name_col)


def matched_metrics(catalogue=CATALOGUE) -> Column:
    """Array of ``struct(metric_name, is_revenue)`` for every metric a line matches."""
    hits = [
        F.when(m.predicate(), F.struct(F.lit(m.name).alias("metric_name"),
                                       F.lit(m.is_revenue).alias("is_revenue")))
        for m in catalogue
    ]
    return F.array_compact(F.array(*hits))


def tagged_lines_sql(source: str = "ledger_lines", catalogue=CATALOGUE) -> str:
    """SQL that tags each line of ``source`` with every metric it matches (one row each)."""
    parts = [
        f"SELECT *, '{m.name}' AS metric_name, {'TRUE' if m.is_revenue else 'FALSE'} AS is_revenue "
        f"FROM {source} WHERE {m.sql_filter}"
        for m in catalogue
    ]
    return "\nUNION ALL\n".join(parts)


def metric_name_tr_sql(col: str, catalogue=CATALOGUE) -> str:
    """Reference SQL (DuckDB) for ``metric_name_tr``."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in metric_name_tr_map(catalogue).items())
    return f"CASE {col} {whens} ELSE {col} END"

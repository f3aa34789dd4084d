"""Check of stored explanations against the books: their direction and the counterparties they name."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.contributors import contributor_totals, counterparty_label
from ledgerlens.sources.store import TableStore

#: Words that state a direction, Turkish and English.
DIRECTIONS = {"up": ("artış", "increase"), "down": ("azalış", "decrease")}
WORD = re.compile(r"[^\W_]+")  # letters and digits
#: Words at the start of a label that lead from a text to the labels it may name.
LEAD = 3


def comparable(text: str | None) -> str:
    """Composed Unicode form in lower case, with one letter for the dotted and the dotless i."""
    return unicodedata.normalize("NFC", text or "").translate({ord(c): "i" for c in "Iİı"}).lower()


def direction(text: str) -> str:
    """``up``, ``down``, ``both`` or ``none``, by the words in a comparable text."""
    said = [way for way, words in DIRECTIONS.items() if any(comparable(w) in text for w in words)]
    return "both" if len(said) > 1 else said[0] if said else "none"


def leads(text: str) -> list[str]:
    """Every run of up to ``LEAD`` words of a text, and '' for labels without words."""
    words = WORD.findall(text)
    return sorted({" ".join(words[i:i + n]) for n in range(1, LEAD + 1) for i in range(len(words))} | {""})


def names(text: str, name: str) -> bool:
    """Whether the text contains the name with no letter or digit directly beside it."""
    return re.search(rf"(?<![^\W_]){re.escape(name)}(?![^\W_])", text) is not None


def label_names(labels: DataFrame, key: str) -> DataFrame:
    """``key, name, lead`` of the ``label`` column, each comparable name once; blank labels have none."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            name = batch["label"].map(lambda label: comparable(label.strip()))
            lead = name.map(lambda n: " ".join(WORD.findall(n)[:LEAD]))
            yield pd.DataFrame({key: batch[key], "name": name, "lead": lead})[name != ""]

    return (labels.select(key, "label").distinct()
            .mapInPandas(fold, f"{key} {labels.schema[key].dataType.simpleString()}, name string, lead string").distinct())


def highlight_fact_check(highlights: DataFrame, anomalies: DataFrame, ledger: DataFrame, store: TableStore) -> DataFrame:
    """One row per explanation of a known anomaly: the direction it states, the real one, and whom it names.

    ``named_causes`` counts the named counterparties with lines behind the anomaly, ``named_others`` the named ones that
    the company only has elsewhere in its ledger. Case, Unicode form and the kind of i make no difference. Texts meet the
    labels of their company by the first words of a label, so only likely labels are looked up in a text.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["text"].map(comparable)
            yield batch.assign(text=text, stated=text.map(direction), lead=text.map(leads))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hit = [names(text, name) for text, name in zip(batch["text"], batch["name"], strict=True)]
            yield batch.loc[pd.Series(hit, batch.index, bool), ["highlight_id", "anomaly_id", "name"]]

    known = anomalies.select("anomaly_id", "company_id", "pct_change")
    texts = store.write(highlights.select("highlight_id", "anomaly_id", "language", "text").join(known, "anomaly_id").mapInPandas(
        fold, "anomaly_id long, highlight_id long, language string, text string, company_id string, pct_change double, "
              "stated string, lead array<string>"), "texts")
    labels = label_names(ledger.select("company_id", counterparty_label().alias("label")), "company_id")
    likely = (texts.select("highlight_id", "company_id", F.explode("lead").alias("lead"))
              .join(labels, ["company_id", "lead"]).select("highlight_id", "name"))
    named = (likely.join(texts.select("highlight_id", "anomaly_id", "text"), "highlight_id")
             .select("highlight_id", "anomaly_id", "text", "name")
             .mapInPandas(look_up, "highlight_id long, anomaly_id long, name string"))
    causes = (label_names(contributor_totals(anomalies, ledger), "anomaly_id")
              .select("anomaly_id", "name", F.lit(1).alias("cause")))
    counts = (named.join(causes, ["anomaly_id", "name"], "left").groupBy("highlight_id")
              .agg(F.count("cause").alias("named_causes"), F.count_if(F.col("cause").isNull()).alias("named_others")))
    change, none = F.col("pct_change"), F.lit(0).cast("long")
    return (texts.join(counts, "highlight_id", "left")
            .select("highlight_id", "anomaly_id", "language", "stated",
                    F.when(change > 0, "up").when(change < 0, "down").otherwise("none").alias("actual"),
                    F.coalesce("named_causes", none).alias("named_causes"),
                    F.coalesce("named_others", none).alias("named_others")))

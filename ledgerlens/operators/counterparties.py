"""One name per counterparty: spellings and typing errors of the same label put together."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import components
from ledgerlens.operators.contributors import counterparty_label
from ledgerlens.sources.store import TableStore


class _Folding(dict):
    """For ``str.translate``: marks vanish, dotless i gets its dot, letters and digits stay, anything else is a blank."""

    def __missing__(self, code: int) -> str | None:
        kind = unicodedata.category(chr(code))
        self[code] = None if kind[0] == "M" else chr(code) if kind[0] == "L" or kind == "Nd" else " "
        return self[code]


def folded(label: str, table: _Folding = _Folding({ord("ı"): "i"})) -> str:
    """The label without case, accents and punctuation, its words one blank apart."""
    return " ".join(unicodedata.normalize("NFD", label).lower().translate(table).split())


def label_forms(labels: DataFrame) -> DataFrame:
    """``labels`` with the folded ``form`` of each ``label``."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(form=batch["label"].map(folded))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in labels.schema)
    return labels.mapInPandas(fold, f"{fields}, form string")


def _mixed(codes: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """A random-looking number for each character at its place."""
    x = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (places.astype(np.uint64) + np.uint64(seed)) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def rests(form: str) -> tuple[np.ndarray, np.ndarray]:
    """``(places, hashes)`` of a text without each of its characters in turn, digits excepted; at place -1, of all of it.

    Hashes are two columns of 64 bits, sums of one number per character and place, so that a text of n characters costs n
    steps and not n copies.
    """
    codes, places = np.frombuffer(form.encode("utf-32-le"), np.uint32), np.arange(len(form))
    columns = []
    for seed in (1, 1 << 40):
        before = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(codes, places, seed))])
        moved = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(codes, places - 1, seed))])
        columns.append(np.concatenate([before[-1:], before[:-1] + moved[-1] - moved[1:]]))
    kept = np.array([True, *(not c.isdecimal() for c in form)])
    return np.arange(-1, len(form))[kept], np.stack(columns, axis=1)[kept].view(np.int64)


def shared_ends(forms: DataFrame, min_length: int = 8) -> DataFrame:
    """The long beginnings and ends by which forms one typing error apart meet: ``key, id, form, cut, head``.

    One error leaves the first ``cut`` characters alone or the last ones, if ``cut`` is at most half the length. It is a power of
    two, so that lengths next to each other have one in common, and a form has two rows or, at a power of two, four.
    """
    n = F.length("form")
    half = F.expr("shiftleft(1, length(bin(length(form))) - 2)")
    cuts = F.array_compact(F.array(half, F.when((n == half * 2) & (n > min_length), F.shiftright(half, 1))))
    return (forms.filter(n >= min_length).select("id", "company_id", "form", F.explode(cuts).alias("cut"))
            .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("head"))
            .select(F.xxhash64("company_id", "cut", "head", F.when(F.col("head"), F.expr("left(form, cut)")).otherwise(F.expr("right(form, cut)"))).alias("key"),
                    "id", "form", "cut", "head"))


def _links(rows: pa.Table, most: int = 20_000_000) -> Iterator[pa.RecordBatch]:
    """Pairs among rows that share a key; ``most`` bounds how many characters are compared at once."""
    keys = rows["key"].to_numpy()
    again = keys[1:] == keys[:-1]
    rows = rows.filter(pa.array(np.append(again, False) | np.insert(again, 0, False))) if len(keys) else rows
    keys, ids, forms = rows["key"].to_numpy(), rows["id"], rows["form"].to_pylist()
    cuts, heads = rows["cut"].to_pylist(), rows["head"].to_pylist()
    parts = np.uint64(1 + sum(map(len, forms)) // most)
    for part in range(int(parts) if forms else 0):
        found = []
        for row, (form, cut, head) in enumerate(zip(forms, cuts, heads)):
            places, hashes = rests(form)
            kept = ((places < 0) | ((places >= cut) == head)) & (hashes[:, 0].view(np.uint64) % parts == part)
            found.append((np.full(kept.sum(), row), places[kept], hashes[kept]))
        row, place, hashes = (np.concatenate(column) for column in zip(*found))
        group = hashes[:, 0] ^ (keys[row] * 0x5851F42D4C957F2D)
        for order, same_place in ((np.lexsort((place, group)), False), (np.lexsort((group, place)), True)):
            r, p, g, h = row[order], place[order], group[order], hashes[order, 1]
            starts = np.insert((g[1:] != g[:-1]) | (h[1:] != h[:-1]) | (same_place & (p[1:] != p[:-1])), 0, True)
            first = np.maximum.accumulate(np.where(starts, np.arange(len(r)), 0))
            pair = (r != r[first]) & (same_place | (p[first] < 0))  # a whole form comes first among what others are without a character
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(x)).combine_chunks() for x in (r[pair], r[first][pair])], ["a", "b"])


def one_edit_links(forms: DataFrame, min_length: int = 8) -> DataFrame:
    """Pairs ``a, b`` of ids of one company's forms (``id, company_id, form``) that one typing error separates, enough to connect all.

    Forms that agree without the character at the same place differ by a replaced one; a form that equals what another one
    is without a character lacks that character. No digit is involved, and both forms have at least ``min_length``
    characters. Forms are only compared if they share a long beginning or end, and then by 128 bits of hash, so what is
    shuffled is a few rows a form and not one a character.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the last key, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                keys = batch["key"].to_numpy()
                start = int(np.searchsorted(keys, keys[-1]))
                if start or (held and held[-1]["key"][0].as_py() != keys[-1]):
                    yield from _links(pa.Table.from_batches([*held, batch.slice(0, start)]))
                    held = []
                held.append(batch.slice(start))
        if held:
            yield from _links(pa.Table.from_batches(held))

    dealt = shared_ends(forms, min_length).repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(link, "a string, b string").distinct()


def counterparty_register(ledger: DataFrame, store: TableStore) -> DataFrame:
    """Every label of every company with the name of its counterparty: ``company_id, label, lines, counterparty``.

    Labels belong together if their folded forms are equal or one typing error apart, and so do labels that a
    chain of such steps connects. The label with most lines names them all (ties: the smallest). Labels without
    letters and digits stand alone.
    """
    counted = ledger.groupBy("company_id", counterparty_label().alias("label")).agg(F.count("*").alias("lines"))
    # Equal forms of a company share an id. A form never starts with a blank, so labels without one have ids of their own.
    own = F.when(F.col("form") == "", F.concat(F.lit(" "), "label")).otherwise(F.col("form"))
    labels = store.write(label_forms(counted).withColumn("id", F.md5(F.concat("company_id", F.lit("\n"), own))), "labels")
    links = store.write(one_edit_links(labels.filter("form != ''").dropDuplicates(["id"])), "links")
    groups = components(links, store, "groups")
    grouped = labels.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = grouped.groupBy("component").agg(F.min(F.struct((-F.col("lines")).alias("less"), "label")).label.alias("counterparty"))
    return grouped.join(names, "component").select("company_id", "label", "lines", "counterparty")

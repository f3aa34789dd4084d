"""Benchmark passages inside documents, by the q-gram lemma.

A passage of m characters that appears with at most k edits still shares m - q + 1 - kq of
its q-grams, and these lie on k + 1 neighbouring diagonals. Documents are scanned once:
q-grams that the benchmark has are counted in bands of diagonals that overlap by half, so
every such appearance lies whole in one band. Bands that reach the bound are verified by an
alignment that stays inside the band.

The benchmark is the query set: it is read in blocks of bounded size, each of which is held
against all documents before the next one is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import numbered
from ledgerlens.sources.store import TableStore

#: Characters per q-gram, and of the shortest passage; passages whose edits leave no whole q-gram get shorter ones.
Q = 8
#: Characters of document text looked at together.
SPAN = 1 << 21
#: Regions aligned together.
TOGETHER = 256
#: Characters of a passage that is looked for as a whole.
PART = 4096


def normalised(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def characters(text: str) -> np.ndarray:
    """Code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def parts(text: str) -> list[str]:
    """The passage in equal parts of at most ``PART`` characters, since alignment takes the square of a length."""
    size = -(-len(text) // max(1, -(-len(text) // PART)))
    return [text[i:i + size] for i in range(0, len(text), size)] if text else []


def gram_size(length: int, budget: float) -> int:
    """The longest q-gram, Q halved as often as needed, that a passage keeps under any edits in its budget."""
    q = Q
    while q > 1 and length < q * (int(length * budget) + 1):
        q //= 2
    return q


def qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash of every run of ``q`` characters (a power of two), by doubling."""
    found, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < q and len(found) > width:
        found = found[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + found[width:]
        found ^= found >> np.uint64(31)
        width *= 2
    return found if width == q else found[:0]


def align(items: list[np.ndarray], texts: list[np.ndarray], widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the fewest edits that turn it into a part of its text, and where that part ends.

    The part starts within the item's width. All pairs advance together, one character of
    their items at a time, the longest items first so that finished ones drop off the end.
    """
    sizes = np.array([len(x) for x in items])
    order, wide = np.argsort(-sizes, kind="stable"), int(widths.max())
    left = np.zeros((len(items), sizes.max()), np.uint32)
    right = np.zeros((len(items), sizes.max() + wide), np.uint32)
    for row, i in enumerate(order):
        left[row, :sizes[i]] = items[i]
        part = texts[i][:right.shape[1]]
        right[row, :len(part)] = part
    steps = np.arange(wide, dtype=np.int32)
    cost = np.where(steps < widths[order, None], 0, sizes.max()).astype(np.int32)
    open_rows = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")  # items longer than i
    for i, n in enumerate(open_rows):
        best = cost[:n] + (right[:n, i:i + wide] != left[:n, i:i + 1])
        np.minimum(best[:, :-1], cost[:n, 1:] + 1, out=best[:, :-1])
        best -= steps
        np.minimum.accumulate(best, axis=1, out=cost[:n])
        cost[:n] += steps
    end = cost.argmin(axis=1)
    edits, ends = np.empty(len(items), np.int64), np.empty(len(items), np.int64)
    edits[order], ends[order] = cost[np.arange(len(items)), end], end
    return edits, np.minimum(ends + sizes, [len(t) for t in texts])


class Passages:
    """Benchmark passages and their q-grams of one size."""

    def __init__(self, items: list[tuple[int, str]], budget: float, q: int):
        self.q = q
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        self.codes = [characters(t) for t in self.texts]
        size = np.array([len(c) for c in self.codes], np.int64)
        self.edits = (size * budget).astype(np.int64)
        self.bound = np.maximum(size - q + 1 - self.edits * q, 1)
        grams = [qgrams(c, q) for c in self.codes]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
        flat = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 22, bool)
        self.known[self.grams >> np.uint64(42)] = True

    def search(self, text: str) -> set[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of every appearance in ``text``."""
        codes = characters(text)
        grams = qgrams(codes, self.q)
        at = np.flatnonzero(self.known[grams >> np.uint64(42)])
        i = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[i] == grams[at]
        at, i = at[same], i[same]
        times = self.count[i]
        entry = np.repeat(self.first[i] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.owner[entry]
        half = self.edits[item] + 1
        band = (np.repeat(at, times) - self.place[entry] + len(codes)) // half  # shifted to stay positive
        key = item * (4 * len(codes) + 4) + band
        bands, hits = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        found, open_regions = set(), []
        for b in bands[hits >= self.bound[bands // (4 * len(codes) + 4)]]:
            n, diagonal = divmod(int(b), 4 * len(codes) + 4)
            k = int(self.edits[n])
            low = max(diagonal * (k + 1) - len(codes) - k, 0)
            high = low + 5 * k + 3 + len(self.texts[n])
            exact = text.find(self.texts[n], low, high)
            if exact >= 0:
                found.add((n, exact, exact + len(self.texts[n]), 0))
            else:
                open_regions.append((n, low, high))
        for i in range(0, len(open_regions), TOGETHER):
            found |= self.verified(codes, open_regions[i:i + TOGETHER])
        return found

    def verified(self, codes: np.ndarray, regions: list[tuple[int, int, int]]) -> set[tuple[int, int, int, int]]:
        """The appearances in ``regions`` (item, start, end) that keep to their edit budget."""
        budget = self.edits[[n for n, _, _ in regions]]
        edits, ends = align([self.codes[n] for n, _, _ in regions], [codes[low:high] for _, low, high in regions], 4 * budget + 3)
        near = np.flatnonzero(edits <= budget)
        if not len(near):
            return set()
        chosen = [(*regions[i][:2], int(ends[i])) for i in near]
        _, lengths = align([self.codes[n][::-1] for n, _, _ in chosen],  # backwards from the end, to find the start
                           [codes[low:low + end][::-1] for _, low, end in chosen], 2 * budget[near] + 1)
        return {(n, low + end - int(length), low + end, int(e))
                for (n, low, end), length, e in zip(chosen, lengths, edits[near], strict=True)}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", budget: float = 0.1, block_chars: int = 4_000_000) -> DataFrame:
    """Every appearance of a benchmark passage in a document, with at most ``budget`` edits per character.

    Both sides are compared in lower case with single spaces. Null and empty texts, and
    passages under 8 characters, match nothing. Passages above 4,096 characters are looked for in
    equal parts, each with an edit budget of its own, and every part found is a row: where the whole
    passage appears within its budget, so does a part. Passages are read in blocks of about
    ``block_chars`` characters. Columns: ``<id_col>, <item_col>, start, end`` (characters of
    the normalised document), ``edits``.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, start long, end long, edits int"
    size = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = size // block_chars + 1

    def block(number: int) -> DataFrame:
        chosen = benchmark.filter(F.pmod(F.xxhash64(item_col, text_col), F.lit(blocks)) == number).select(item_col, text_col)
        items = [(i, t) for i, whole in ((r[0], normalised(r[1])) for r in chosen.distinct().collect()) for t in parts(whole) if len(t) >= Q]
        reach = max((len(t) for _, t in items), default=0) * 2

        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, str]]:
            """Document, place and text of every ``SPAN`` characters, with ``reach`` more on both sides."""
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    text = normalised(text.as_py())
                    for start in range(0, len(text), SPAN):
                        yield doc.as_py(), start, text[max(start - reach, 0):start + SPAN + reach]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = [gram_size(len(t), budget) for _, t in items]
            by_size = [Passages([x for x, s in zip(items, sizes, strict=True) if s == q], budget, q) for q in set(sizes)]
            gap = "\n" * (int(reach * budget) + 1)  # more than any passage can spend on edits

            def found(group: list[tuple[object, int, str]]) -> pa.RecordBatch:
                starts = np.cumsum([0, *(len(t) + len(gap) for _, _, t in group)])
                text, rows = gap.join(t for _, _, t in group), set()
                for passages in by_size:
                    for n, start, end, edits in passages.search(text):
                        g = int(np.searchsorted(starts, start, side="right")) - 1
                        doc, own, _ = group[g]
                        shift = max(own - reach, 0) - int(starts[g])
                        if own <= start + shift < own + SPAN:  # the neighbouring piece has the others
                            rows.add((doc, passages.ids[n], start + shift, end + shift, edits))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

            group, held = [], 0
            for piece in pieces(batches):
                group.append(piece)
                held += len(piece[2])
                if held >= SPAN:
                    yield found(group)
                    group, held = [], 0
            if group:
                yield found(group)

        if not items:
            return docs.sparkSession.createDataFrame([], schema)
        out = pa.schema([("id", to_arrow_type(docs.schema[id_col].dataType)),
                         ("item", to_arrow_type(benchmark.schema[item_col].dataType)),
                         ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
        return docs.select(id_col, text_col).mapInArrow(scan, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    store = TableStore.for_run(docs.sparkSession, "decontamination")
    for number in range(blocks):  # each block is done before the next one is read
        matches = store.append(block(number), "matches")
    return matches.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without rows that hold a benchmark passage, columns unchanged. Ids may repeat or be null."""
    rows = numbered(docs, TableStore.for_run(docs.sparkSession, "decontamination-rows"))
    texts = rows.select("row", F.col("doc")[text_col].alias(text_col))
    hit = benchmark_matches(texts, benchmark, "row", text_col).select("row").distinct()
    return rows.join(hit, "row", "left_anti").select("doc.*")

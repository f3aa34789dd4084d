"""Groups spelling variants: words of the corpus that differ by a single edit.

A word is a vector of letter counts, and its rare variants lie close to it: a replaced letter
moves the vector by two in L1 distance, an inserted or deleted one by one. K-d trees over these
vectors, one per word length, turn the search for variants into range searches: per pair of
lengths, boxes that are further away than an edit can reach are left out, and what remains
is compared letter by letter.

The vocabulary is never in one place. Trees fitted on a bounded sample of words only cut the
space into cells. Each word goes to every cell that its edits can reach, and a task builds
an exact tree of its own over the words at home in a cell.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

#: Latin-1 bytes: A-Z in lower case, other letters from U+00C0 on as they are, the rest as space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
#: Letters are counted by their code modulo this number. Letters that share a count only bring vectors closer.
SIZE = 32
#: Words in a leaf of a cell's own tree.
LEAF = 64


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` as Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def misspelt(doc_id: object, words: Counter[bytes], every: int) -> Iterator[tuple[bytes, int]]:
    """``words`` with counts, as they are after a letter is lost.

    A word loses one where ``every`` divides the crc32 of ``<doc_id>:<word>``, its place being
    that number modulo the word's length. 0 leaves all words whole.
    """
    start = zlib.crc32(f"{doc_id}:".encode())
    for word, n in words.items():
        if every:
            code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if code % every == 0:
                place = code % len(word)
                word = word[:place] + word[place + 1:]
        yield word, n


def word_counts(docs: DataFrame, id_col: str, text_col: str, min_length: int, lose_every: int, held: int = 400_000) -> DataFrame:
    """``word, n`` over all documents. Tasks add up to ``held`` words at a time before anything is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: defaultdict[bytes, int] = defaultdict(int)

        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in total], pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                long_enough = [w for w in letter_runs(text.as_py()) if len(w) >= min_length]
                for word, n in misspelt(doc_id.as_py(), Counter(long_enough), lose_every):
                    if len(word) >= min_length:
                        total[word] += n
                if len(total) >= held:
                    yield flush()
        yield flush()

    return docs.select(id_col, text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def as_matrix(words: list[bytes]) -> np.ndarray:
    """One row of character codes per word; all words have the same length."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    rows = np.arange(len(codes))[:, None] * SIZE
    return np.bincount((rows + codes % SIZE).ravel(), minlength=len(codes) * SIZE).reshape(-1, SIZE)


def grow(points: np.ndarray, rows: np.ndarray, leaf: int) -> tuple:
    """A k-d tree over ``points[rows]``: ``(letter, cut, up to the cut, above it)``, or ``(rows,)`` as a leaf.

    Rows are halved along the letter that varies most. A leaf holds more than ``leaf`` rows only if their vectors are equal.
    """
    own = points[rows]
    letter = int(own.var(axis=0).argmax())
    top = own[:, letter].max()
    if len(rows) <= leaf or own[:, letter].min() == top:
        return (rows,)
    cut = min(int(np.median(own[:, letter])), int(top) - 1)
    left = own[:, letter] <= cut
    return letter, cut, grow(points, rows[left], leaf), grow(points, rows[~left], leaf)


def reached(tree: tuple, points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every leaf, with the rows of ``points`` whose L1 distance to its box is at most ``radius``."""
    far = np.iinfo(np.int64).max // 4
    stack = [(tree, np.arange(len(points)), np.zeros(len(points), np.int64), {})]
    while stack:
        node, rows, gap, box = stack.pop()
        if len(node) == 1:
            yield node[0], rows
            continue
        letter, cut, left, right = node
        low, high = box.get(letter, (-far, far))
        x = points[rows, letter]
        without = gap - np.maximum(low - x, 0) - np.maximum(x - high, 0)
        for child, a, b in ((left, low, cut), (right, cut + 1, high)):
            wide = without + np.maximum(a - x, 0) + np.maximum(x - b, 0)
            near = wide <= radius
            if near.any():
                stack.append((child, rows[near], wide[near], box | {letter: (a, b)}))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each pair of rows differ by exactly one replaced letter, or by one more in ``long``."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    start = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= width


def near_pairs(asked: np.ndarray, home: np.ndarray, tree: tuple, vectors: np.ndarray, block: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asked`` and ``home`` (character codes) that are one edit apart.

    ``tree`` and ``vectors`` belong to ``home``. At most ``block`` pairs of vectors are compared at once.
    """
    gap = asked.shape[1] - home.shape[1]
    points = letter_vectors(asked)
    size, float_points, float_home = (points**2).sum(axis=1), points.astype(float), vectors.astype(float)
    home_size = (vectors**2).sum(axis=1)
    for leaf, rows in reached(tree, points, 2 - abs(gap)):
        step = max(1, block // len(leaf))
        for part in (rows[i:i + step] for i in range(0, len(rows), step)):
            # One edit changes at most two counts, by one each: the squared distance is at most two.
            square = size[part][:, None] + home_size[leaf] - 2 * (float_points[part] @ float_home[leaf].T)
            a, b = np.nonzero(square <= 2 - abs(gap))
            a, b = part[a], leaf[b]
            fits = one_edit(home[b], asked[a]) if gap > 0 else one_edit(asked[a], home[b])
            yield a[fits], b[fits]


def variants_in_cell(cell: pa.Table) -> pa.Table:
    """Per word that reaches a cell (``word, n, home``): how many near words are at home there, and the most frequent one."""
    words = np.array([w.encode("latin-1") for w in cell["word"].to_pylist()], object)
    n, at_home = cell["n"].to_numpy(), np.flatnonzero(cell["home"].to_numpy())
    at_home = at_home[np.argsort(words[at_home])]
    count, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    if len(at_home):
        home = as_matrix(list(words[at_home]))
        vectors = letter_vectors(home)
        tree = grow(vectors, np.arange(len(home)), LEAF)
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            found = list(near_pairs(as_matrix(list(words[rows])), home, tree, vectors))
            a, b = rows[np.concatenate([x for x, _ in found])], np.concatenate([x for _, x in found])
            count += np.bincount(a, minlength=len(words))
            order = np.lexsort((b, -n[at_home[b]], a))  # words at home are sorted, so the smaller row is the smaller word
            first, place = np.unique(a[order], return_index=True)
            best[first] = at_home[b[order][place]]
    known = best >= 0
    return pa.table({"word": cell["word"], "n": cell["n"], "n_near": count,
                     "near": pa.array(np.where(known, cell["word"].to_numpy(zero_copy_only=False)[best], None), pa.string()),
                     "near_n": pa.array(n[best], mask=~known)})


def spread_to_cells(words: DataFrame, cell_size: int, max_sample: int) -> DataFrame:
    """``length, cell, word, n, home``: each word in its own cell and in every other that one edit can reach.

    Cells come from trees over at most ``max_sample`` words, chosen by a hash. All words are placed.
    """
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(max_sample).toArrow()["word"].to_pylist()
    by_length = defaultdict(list)
    for word in sample:
        by_length[len(word)].append(word.encode("latin-1"))
    leaf = max(8, cell_size * len(sample) // max(total, 1))
    trees = {}
    for length, own in by_length.items():
        points = letter_vectors(as_matrix(own))
        trees[length] = number_leaves(grow(points, np.arange(len(own)), leaf), iter(range(len(own))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            lengths = np.array([len(w) for w in text])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                points = letter_vectors(as_matrix([text[i] for i in rows]))
                for other, radius in ((length - 1, 1), (length, 2), (length + 1, 1)):
                    tree = trees.get(int(other), (0,))
                    own = {cell: at for cell, at in reached(tree, points, 0)} if other == length else {}
                    for cell, at in reached(tree, points, radius):
                        moved = batch.take(pa.array(rows[at]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), other, np.int32)), pa.array(np.full(len(at), cell, np.int32)), *moved.columns,
                             pa.array(np.isin(at, own.get(cell, [])))], ["length", "cell", "word", "n", "home"])

    return words.select("word", "n").mapInArrow(place, "length int, cell int, word string, n long, home boolean")


def number_leaves(tree: tuple, numbers: Iterator[int]) -> tuple:
    """``tree`` with a number in place of each leaf's rows."""
    return (next(numbers),) if len(tree) == 1 else (*tree[:2], *(number_leaves(t, numbers) for t in tree[2:]))


def follow_forms(forms: DataFrame, store: TableStore) -> DataFrame:
    """``word, root``: where the forms (``word, form``) lead in the end. Every round doubles the steps taken."""
    now, step = store.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step += 1
        now = store.write(now, f"roots-{step}")
        if not now.filter("moved").take(1):
            return now.select("word", "root")
        now = now.select("word", "root")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5, lose_every: int = 0, cell_size: int = 10_000, max_sample: int = 200_000) -> DataFrame:
    """Every frequent word with the word it is probably a misspelling of.

    Words are runs of Latin letters with at least ``min_length`` letters that occur ``min_count`` times. Two are
    near if one inserted, deleted or replaced letter separates them. A word's ``form`` is its most frequent near
    word (ties: the smallest), provided that it occurs ``ratio`` times as often; ``root`` is where the forms lead,
    or the word itself. Null and empty texts have no words. ``lose_every`` drops letters from the text first, as
    :func:`misspelt` says. Columns: ``word, form, root, n, n_near, form_n``.
    """
    store = TableStore.for_run(docs.sparkSession, "spelling-variants")
    words = store.write(word_counts(docs, id_col, text_col, min_length, lose_every).filter(F.col("n") >= min_count), "words")
    in_cells = spread_to_cells(words, cell_size, max_sample).groupBy("length", "cell").applyInArrow(
        variants_in_cell, "word string, n long, n_near long, near string, near_n long")
    nearest = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = in_cells.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), nearest.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = store.write(found.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                      F.when(is_form, -F.col("best.less")).alias("form_n")), "judged")
    roots = follow_forms(judged.filter("form is not null"), store)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

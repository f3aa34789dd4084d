"""URL verdicts from rules and from a tree of path templates.

Rules name a host and the start of a path. URLs that no rule fits are judged by their path
template. Per host, paths form a tree of segments: digits become ``{n}`` at once, then,
level by level, children that are rare among many siblings become one ``*`` branch. What
decides are labels of the pages' contents, which :func:`page_labels` takes over from labelled
documents that share text with a page; pages that a rule decides say nothing about the others
and are not counted. Sibling templates whose share of bad pages does not differ significantly
are merged and judged on their joint counts, and so are templates without labelled pages; a
template is rejected when its smoothed share of bad pages is high enough.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordHashes, split_words, window_hashes
from ledgerlens.sources.store import TableStore

#: Words of the runs that are hashed, and neighbouring runs of which the smallest hash stands for all.
RUN, NEIGHBOURS = 8, 5
#: What is not text in a page; whatever is left open ends with the page.
MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|</?[a-z!?][^>]*>?", re.IGNORECASE | re.DOTALL)


def page_text(page: str | None) -> str:
    """The text of an HTML page, without markup, scripts and styles."""
    return html.unescape(MARKUP.sub(" ", page or ""))


def fingerprints(words: np.ndarray) -> np.ndarray:
    """Distinct hashes that stand for a text: two texts that share 12 words in a row share one."""
    runs = window_hashes(words, RUN)
    n = len(runs) - NEIGHBOURS + 1
    return np.unique(reduce(np.minimum, (runs[i:i + n] for i in range(NEIGHBOURS)))) if n > 0 else runs[:0]


def page_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame, id_col: str = "page_id", html_col: str = "html",
                doc_col: str = "doc_id", text_col: str = "text", bad_col: str = "bad", max_labelled: int = 10_000) -> DataFrame:
    """Which pages are bad, told by labelled documents with the same text.

    ``labels`` says which documents are bad (``<doc_col>, <bad_col>``; null counts as unlabelled). At most ``max_labelled``
    of them are used, chosen by a hash of their id, so that every task can hold their hashes and none of a page's has to
    be shuffled. Each passage that a page shares with them counts with the share of bad ones among the documents that
    hold it; a page is bad when these shares are above one half on average. Passages of 12 words and more are always
    found, those under 8 never; pages that share none have no row. Columns: ``<id_col>, bad``.
    """
    store = TableStore.for_run(pages.sparkSession, "page-labels")
    chosen = (labels.filter(F.col(bad_col).isNotNull()).groupBy(F.col(doc_col).alias("id")).agg(F.max(F.col(bad_col).cast("int")).alias("is_bad"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    known = documents.select(F.col(doc_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # max_labelled short rows

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [fingerprints(hashes.of(split_words(text.as_py()))) for text in batch["text"]]
            runs = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["is_bad"].to_numpy(), [len(x) for x in found])), pa.array(runs)], ["is_bad", "run"])

    table = store.write(known.select("is_bad", "text").mapInArrow(split, "is_bad int, run long").groupBy("run")
                        .agg(F.avg("is_bad").cast("float").alias("share")), "runs").toArrow()
    order = np.argsort(table["run"].to_numpy())
    runs, shares = table["run"].to_numpy()[order], table["share"].to_numpy()[order]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, bad = [], []
            for row, page in enumerate(batch.column(1)):
                own = fingerprints(hashes.of(split_words(page_text(page.as_py())))).view(np.int64)
                place = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
                shared = shares[place[runs[place] == own]] if len(runs) else shares
                if len(shared):
                    rows.append(row)
                    bad.append(bool(shared.mean() > 0.5))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(bad, pa.bool_())], ["id", "bad"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(match, f"id {id_type}, bad boolean").withColumnRenamed("id", id_col)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(paths: DataFrame, store: TableStore, depth: int, children: int, share: float) -> DataFrame:
    """The template of every distinct ``(host, shape)``.

    ``paths`` has ``host, shape, pages`` (a shape is a path with its digits replaced). A
    segment is variable when its parent has more than ``children`` children and it holds
    less than ``share`` of the parent's pages. Segments from ``depth`` on count as one.
    """
    level = store.write(paths.withColumns({"parts": F.split("shape", "/", depth), "template": F.lit("")}), "level-0")
    for d in range(1, depth):
        if not level.filter(F.size("parts") > d).take(1):
            break
        segment = F.try_element_at("parts", F.lit(d + 1))
        child = (level.filter(segment.isNotNull()).groupBy("host", "template", segment.alias("segment"))
                 .agg(F.sum("pages").alias("of_child")))
        parent = child.groupBy("host", "template").agg(F.sum("of_child").alias("of_parent"), F.count("*").alias("n"))
        rare = (child.join(parent.filter(F.col("n") > children), ["host", "template"])
                .filter(F.col("of_child") < share * F.col("of_parent")).select("host", "template", "segment", F.lit("*").alias("any")))
        named = level.withColumn("segment", segment).join(rare, ["host", "template", "segment"], "left")
        grown = F.concat("template", F.lit("/"), F.coalesce("any", "segment"))
        level = store.write(named.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(grown))
                            .drop("segment", "any"), f"level-{d}")
    return level.select("host", "shape", "template")


def judge_urls(pages: DataFrame, rules: dict[str, str], labels: DataFrame, id_col: str = "page_id", url_col: str = "url", depth: int = 8,
               children: int = 20, share: float = 0.05, prior: float = 0.1, weight: float = 10.0,
               reject: float = 0.5) -> DataFrame:
    """``block`` or ``allow`` for every URL.

    ``rules`` maps ``host/path`` to a verdict; the longest fitting rule decides. Otherwise
    the URL's template does: it is blocked when ``(bad + prior * weight) / (labelled +
    weight)`` is above ``reject``, counted over its pages in ``labels`` (``<id_col>, bad``)
    that no rule decides. Null URLs and URLs without ``://`` have an empty host and
    path and are judged like any other. Columns: ``<id_col>, host, path, rule, template,
    verdict``.
    """
    store = TableStore.for_run(pages.sparkSession, "url-filter")
    host, path = host_and_path(F.col(url_col))
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    seen = store.write(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
                       .withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules),
                                     "shape": F.regexp_replace("path", "[0-9]+", "{n}")})
                       .withColumn("ruled", F.try_element_at(verdict, F.col("rule"))), "urls")
    known = labels.filter(F.col("bad").isNotNull()).select(F.col(id_col).alias("id"), F.col("bad").cast("int").alias("bad"))
    evidence = (seen.filter(F.col("ruled").isNull()).join(known, "id").groupBy("host", "shape")
                .agg(F.count("*").alias("labelled"), F.sum("bad").alias("blocked")))
    shapes = store.write(seen.groupBy("host", "shape").agg(F.count("*").alias("pages"))
                         .join(evidence, ["host", "shape"], "left").fillna(0, ["labelled", "blocked"]), "shapes")
    templates = path_templates(shapes.select("host", "shape", "pages"), store, depth, children, share)

    counts = ["labelled", "blocked"]
    leaf = (shapes.join(templates, ["host", "shape"]).groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in counts))
            .withColumn("branch", F.regexp_replace("template", "/[^/]*/?$", "")))
    branch = leaf.groupBy("host", "branch").agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
    rate = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    noise = F.sqrt((rate * (1 - rate) + 0.01) / F.greatest("labelled", F.lit(1)))
    similar = (F.col("labelled") == 0) | (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - rate) <= 2 * noise)
    joint = {c: F.when(similar, F.col(f"all_{c}")).otherwise(F.col(c)) for c in counts}
    purity = (joint["blocked"] + prior * weight) / (joint["labelled"] + weight)
    judged = leaf.join(branch, ["host", "branch"]).select("host", "template", (purity > reject).alias("rejected"))

    by_shape = templates.join(judged, ["host", "template"])
    own = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return seen.join(by_shape, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", "template", F.coalesce("ruled", own).alias("verdict"))

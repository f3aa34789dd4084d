"""Jobs ``job(spark, base_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    hard_negatives,
    near_dedup,
    packing,
    quality,
    sharding,
    spelling_variants,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), tokenizer_file())


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1,024."""
    return packing.pack(_table(spark, base_dir, "documents"), tokenizer_file())


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row count."""
    dealt = sharding.shard(_table(spark, base_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of the rest."""
    left = substring_dedup.remove_repeats(_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


#: Hosts and paths with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule.

    Where no rule fits, pages with the text of toxic or low-quality documents count against their URL's template.
    """
    pages = _table(spark, base_dir, "pages")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = url_filter.page_labels(pages, _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels").withColumn("bad", bad))
    return url_filter.judge_urls(pages, URL_RULES, labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = _table(spark, base_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, _table(spark, base_dir, "labels")))


def formatted_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered turn by turn."""
    return chat_format.format_chats(_table(spark, base_dir, "conversations"))


def word_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frequent word with the word it is probably a misspelling of.

    One in 199 words per document loses a letter first, so that the corpus holds misspellings whose origin is known.
    """
    return spelling_variants.spelling_variants(_table(spark, base_dir, "documents"), lose_every=199)


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; one in seven carries another class's label."""
    changed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, base_dir, "embeddings").withColumn("label", changed)
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality. A third of the documents, told by a hash, never lends its labels."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels").filter(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))

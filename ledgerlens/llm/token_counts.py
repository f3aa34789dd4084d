"""Token counts from piece counts of distinct pre-tokens.

A byte-level BPE never merges across pre-tokens, so a document's token count is the sum,
over its pre-tokens, of how many pieces each one makes. Most pre-tokens repeat: each task
keeps a table of pre-tokens it has met, encodes only new ones, looks the rest up, and adds.
The frequencies of a document and the piece table meet inside the task, so no text and no
token id is shuffled, collected or stored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as the tokenizer's split pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space that belongs to no word. The split
#: pattern of byte-level BPE cuts at all these places, so each unit encodes on its own.
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


class PieceCounts(dict):
    """Pre-token to its number of pieces; forgets all once it holds ``limit`` pre-tokens."""

    def __init__(self, tokenizer, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def learn(self, units: set[str]) -> None:
        """Encode the pre-tokens not met before, in one batch."""
        if len(self) > self.limit:
            self.clear()
        new = [u for u in units if u not in self]
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """UTF-8 size and token count of every whole text.

    ``tokenizer_file`` is a byte-level BPE in the tokenizers library's JSON format, readable
    on every executor. Counts equal ``encode(text, add_special_tokens=False)``; special
    strings inside a text count as one token, as by default. Null and empty texts have no
    tokens. Columns: ``<id_col>, n_bytes, n_tokens, over_limit`` (more than ``limit``).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        special = [t["content"] for t in json.load(f)["added_tokens"]]
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def units(text: str) -> list[str]:
        if cut is None or not cut.search(text):
            return UNIT.findall(text)
        return [u for i, part in enumerate(cut.split(text)) for u in ([part] if i % 2 else UNIT.findall(part))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        pieces = PieceCounts(Tokenizer.from_file(tokenizer_file))
        for batch in batches:
            totals = []
            for text in batch.column(2):
                found = units(text.as_py() or "")
                pieces.learn(set(found))
                totals.append(sum(map(pieces.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(totals, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                       .alias("n_bytes"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Running a caller-supplied model over a table of prompts.

The model is any Python function ``prompt -> reply text``. Calls run inside
``mapInPandas`` on as many partitions as the caller allows (that bounds concurrent
calls against the service), one failure never stops the others, and the replies are
meant to be written once and read back: a lazy plan that calls a model would call it
again on every action or task retry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "reply string, error string, replied_at timestamp"


def run_model(prompts: DataFrame, model: Callable[[str], str], key_columns: list[str],
              concurrency: int = 8, prompt_column: str = "prompt") -> DataFrame:
    """One row per prompt with ``reply`` (NULL on failure), ``error`` and ``replied_at``."""
    keys = prompts.select(*key_columns, F.col(prompt_column).alias("_prompt"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema.fields
                       if f.name != "_prompt") + ", " + REPLY_SCHEMA

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies, errors, times = [], [], []
            for prompt in batch["_prompt"]:
                try:
                    replies.append(model(prompt))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                times.append(pd.Timestamp.now(tz="UTC"))
            out = batch.drop(columns=["_prompt"])
            out["reply"] = replies
            out["error"] = errors
            out["replied_at"] = times
            yield out

    return keys.repartition(concurrency).mapInPandas(call, schema)

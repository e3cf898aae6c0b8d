"""Column functions that work on many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.texthash import chunks


def by_text(work: Callable[[list[str]], Sequence], result: str) -> Column:
    """``work`` applied to column ``text``, null counting as empty, some megabytes of texts at a time."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([value for a, b in chunks(texts) for value in work(texts[a:b])], dtype="float64" if result == "double" else object)

    # Spark takes the kind of function from these types, which postponed annotations hide.
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, result)(F.coalesce(F.col("text"), F.lit("")))

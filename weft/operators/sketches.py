"""Mergeable frequency sketches.

``heavy_hitters`` runs the Misra-Gries summary (generalised to batches, as in
Agarwal et al., "Mergeable Summaries", PODS 2012) inside each task with pandas,
then merges the per-task summaries with one small Spark aggregation. Every
estimate undercounts by at most ``N / (k + 1)``, whatever the skew, and each
task keeps at most ``k`` counters.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint


def _summarise(column: str, k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(batch)
            counts = counts.add(values.value_counts(), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame(
            {
                "value": list(counts.index) + [None],
                "n": list(counts.astype("int64").values) + [total],
                "is_total": [False] * len(counts) + [True],
            }
        )

    return run


def heavy_hitters(df: DataFrame, column: str, min_share: float, max_error_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the rows.

    Returns ``(value, n)`` where ``n`` undercounts by at most ``max_error_share``
    of the rows. Every value with at least ``min_share`` of the rows is listed,
    and no value with less than ``min_share - max_error_share`` is.
    """
    k = max(1, math.ceil(1.0 / max_error_share) - 1)
    partial = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarise(column, k), "value string, n long, is_total boolean"
    )
    partial = checkpoint(partial)
    total = partial.where("is_total").agg(F.sum("n")).scalar()
    merged = partial.where(~F.col("is_total")).groupBy("value").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") >= (min_share - max_error_share) * total)

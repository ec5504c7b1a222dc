"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(docs: DataFrame, rows: int, total: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """About ``rows`` of the ``total`` documents, chosen by the hash of the id, or of the text
    where there is no id. All of them if there are fewer."""
    if total <= rows:
        return docs
    nameless = F.when(F.col(doc_id).isNull(), F.col(text))
    return docs.where(F.pmod(F.xxhash64(doc_id, nameless), F.lit(total)) < rows)

"""Bounded samples of documents for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, rows: int, most_chars: int) -> list[str]:
    """Texts of about ``rows`` documents picked by hash, without those that are empty or over ``most_chars``.

    The share to pick is known beforehand from the number of documents, so no task sends more than its part.
    The same documents give the same sample, in the same order.
    """
    share = min(1.0, rows / max(1, docs.count()))
    picked = docs.where(F.expr("abs(xxhash64(doc_id, length(text)) % 1000000007)") < int(share * 1000000007))
    return sorted(r["text"] for r in picked.where(F.length("text").between(1, most_chars)).select("text").toLocalIterator())

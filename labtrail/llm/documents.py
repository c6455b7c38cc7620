"""Composite key for identifying documents and joining operator results back to them.

Ids should be unique, but may not be. The key combines the id with a hash of the text, so a result
only joins to the text it was computed from.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and ``text``."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition that joins ``docs`` to ``results`` on `DOCUMENT_KEY`, regardless of their other columns."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        F.xxhash64(docs["text"]) == results["text_hash"]
    )

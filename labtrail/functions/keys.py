"""Keys for grouping and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_hash_key(*keys: str) -> list[Column | str]:
    """Prepend a hash of ``keys``, which makes sorting several times faster without changing the groups.

    Window functions and struct aggregations sort by their keys. That sort is only fast when the
    leading key distinguishes rows, which a hash of all keys nearly always does.
    """
    return [F.expr(f"xxhash64({', '.join(keys)})"), *keys]

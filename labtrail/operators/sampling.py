"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.sequences import with_running_aggregates
from labtrail.session import get_shuffle_partitions

# Apply the fraction in fixed-point billionths so that 0.1 of 30 is exactly 3.
RESOLUTION = 10**9


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample the floor or ceiling of ``fraction * n`` rows from each stratum of size n.

    Each stratum is ordered by a hash of the unique ``key`` and then sampled systematically from a
    random offset, so every row is included with probability ``fraction``. The result depends on the
    seed and the set of rows, but not on the input order.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    step = int(fraction * RESOLUTION + 0.5)
    hashed = df.selectExpr("*", f"xxhash64({seed:d}L, {key}) AS _lot")
    # Use the high bits of the hash to split each stratum into 16 to 32 slices per shuffle partition.
    slices = F.shiftright(
        "_lot", 60 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    ranked = with_running_aggregates(
        hashed, strata, ["_lot", key], {"_turn": ("sum", "1")}, slices
    )
    offset = f"pmod(xxhash64({', '.join([f'{seed:d}L', *strata])}), {RESOLUTION})"
    return ranked.filter(
        f"(_turn % {RESOLUTION} * {step} + {offset}) % {RESOLUTION} < {step}"
    ).select(*df.columns)

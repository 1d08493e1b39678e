"""Collect a bounded number of the most frequent rows from a table of any size."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log-scale histogram bins per doubling of the count, giving about 2,000 bins in total.
BINS_PER_DOUBLING = 32


def compute_frequency_cutoff(
    df: DataFrame, count: Column, limit: int
) -> tuple[Column, int, int]:
    """Build a predicate that selects at most ``limit`` rows with the highest positive ``count``.

    Also return the numbers of rows that pass and fail it. The cutoff comes from a histogram,
    because a sort with a limit would send ``limit`` rows from every partition to a single task.
    """
    bin_col = F.floor(F.log2(count) * BINS_PER_DOUBLING)
    histogram = sorted(df.groupBy(bin_col).count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (bin_id for (bin_id, _), total in zip(histogram, totals) if total > limit), -1
    )
    num_passing = sum(size for bin_id, size in histogram if bin_id > cutoff)
    return (
        bin_col > cutoff,
        num_passing,
        sum(size for _, size in histogram) - num_passing,
    )


def collect_most_frequent(df: DataFrame, count: Column, limit: int) -> pa.Table:
    """Collect the rows that pass :func:`compute_frequency_cutoff` as an Arrow table.

    ``df`` is read twice and should be materialized.
    """
    return df.filter(compute_frequency_cutoff(df, count, limit)[0]).toArrow()

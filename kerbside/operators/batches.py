"""Split a table into range-based batches without sorting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_batch_number(df: DataFrame, order_col: Column, batches: int) -> Column:
    """Return a batch number from 0 to ``batches - 1``, non-decreasing in the numeric ``order_col``.

    Batch boundaries are approximate quantiles, computed once and inlined as literals, so batches
    are similar in size and a recomputed task assigns each row to the same batch.
    """
    batch_number = F.lit(0)
    if batches > 1:
        probabilities = [boundary / batches for boundary in range(1, batches)]
        for boundary in (
            df.agg(F.percentile_approx(order_col, probabilities, 100)).first()[0] or ()
        ):
            batch_number += F.when(order_col > boundary, 1).otherwise(0)
    return batch_number

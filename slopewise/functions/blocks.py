"""Convert numeric columns to NumPy. Spark serializes one array column to Arrow faster than a dozen scalar columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from slopewise.functions.columns import quoted


def to_double_array(col_names: Sequence[str]) -> Column:
    """Pack the given columns into an array of doubles."""
    return expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in col_names) + ")"
    )


def to_numpy_block(batch: pa.ListArray, num_cols: int) -> np.ndarray:
    """Convert a batch of packed rows to a NumPy array of shape `(num_cols, len(batch))`, with nulls as NaN."""
    return (
        batch.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), num_cols)
        .T.copy()
    )

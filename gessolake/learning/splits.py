"""Train/test split for labelled works."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

HOLD_OUT_EVERY = 5


def split(is_labelled: Column, default: str = "unlabelled") -> Column:
    """Assign a labelled work to ``test`` if its id is divisible by five, otherwise to ``train``."""
    is_held_out = col("work_id") % HOLD_OUT_EVERY == 0
    return when(is_labelled, when(is_held_out, "test").otherwise("train")).otherwise(
        default
    )


def is_train() -> Column:
    """Return whether the row is in the training split."""
    return col("split") == "train"

"""Row-count reports for job outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from gessolake.operators.relations import union_by_name, pad_groups


def count_report(
    frames: Mapping[str, Mapping[str, DataFrame]], key: str = "table_name"
) -> DataFrame:
    """Count every ``frames[name][metric]`` in one stage: a row per name, a column per metric."""
    metrics = list(next(iter(frames.values())))
    tagged_rows = union_by_name(
        df.select(lit(name).alias(key), lit(metrics.index(metric)).alias("heading"))
        for name, metric_frames in frames.items()
        for metric, df in metric_frames.items()
    )
    counts = [
        count_if(col("heading") == i).alias(name) for i, name in enumerate(metrics)
    ]
    return pad_groups(tagged_rows, key, frames).groupBy(key).agg(*counts)

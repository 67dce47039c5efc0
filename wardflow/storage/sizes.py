"""Size estimates that let small inputs, such as a 15-minute batch, skip large-input safeguards."""

from pyspark.sql import DataFrame

# Session config key: inputs under this many bytes skip materialization and skew detection.
SMALL_INPUT_BYTES = "spark.wardflow.smallInputBytes"

_DEFAULT_SMALL_INPUT_BYTES = 16 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source files of ``df`` without running a Spark job.

    A source with no size statistics is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame, fan_out: int = 1) -> bool:
    threshold_bytes = df.sparkSession.conf.get(
        SMALL_INPUT_BYTES, str(_DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) * fan_out < int(threshold_bytes)

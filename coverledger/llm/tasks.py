"""Helpers for broadcasting models and sizing the Arrow batches sent to Python workers."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


class _PickledByValue:
    """Wrapper that unpickles to its value. A plain broadcast would pickle classes by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's maximum Arrow batch size, unless the user has already configured it.

    A task holds several off-heap copies of a batch, which adds up at Spark's 64 MB default. The
    setting must stay in place after this call, because it is read at execution time.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df

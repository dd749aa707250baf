"""Short-lived tables, and classes of linked positions within one task."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame

from lojastar.session import fresh_dir


@contextmanager
def stored(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``frame`` as a Parquet table in the shared checkpoint folder, deleted on exit."""
    spark = frame.sparkSession
    folder = fresh_dir(spark, purpose)
    try:
        frame.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def merge_classes(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the classes of linked positions in place.

    ``root[i]`` is the smallest position in the class of ``i``, before and after.
    """
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := root[root], root):
            root[:] = above

"""Writing several outputs of one computed input in one go."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_outputs(source: DataFrame, outputs: dict[str, DataFrame]) -> None:
    """Write each ``path -> DataFrame`` of ``outputs``, all derived from ``source``.

    ``source`` is computed once and kept while the outputs are written as
    concurrent jobs; every output replaces what its path held.
    """
    source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            futures = [pool.submit(df.write.mode("overwrite").parquet, path) for path, df in outputs.items()]
            for future in futures:
                future.result()
    finally:
        source.unpersist()

"""Preparing a session for operators that run Python on whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wordmill.session import ship_package

TEXTS_PER_BATCH = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on workers and keep their batches small.

    Spark hands Python 10,000 rows at a time by default.  For whole texts that
    is tens of megabytes in several copies, which each worker then keeps, so
    the session's limit is lowered to ``TEXTS_PER_BATCH`` rows (never raised).
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))

"""Running totals kept up to date by a stream.

Repeated deliveries are dropped by their key for as long as the stream lives,
so the stream's state holds every key once.  Each batch adds the new totals of
the groups it changed to a table, marked with the batch's number; the newest
totals of each group are the current ones.  A batch that is run again after a
stop adds the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def keep_totals(spark: SparkSession, source: str, schema: T.StructType, key: str, groups: Sequence[Column], totals: Sequence[Column],
                checkpoint: str, output: str) -> DataFrame:
    """Process every file available now, then return one row of ``totals`` per group of the distinct events so far.

    ``source`` is a path pattern; ``key`` identifies an event, and rows
    without one are one event.
    """
    events = spark.readStream.schema(schema).parquet(source).dropDuplicates([key])
    changed = events.groupBy(*groups).agg(*totals)

    def add(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").parquet(output)

    query = changed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).outputMode("update").trigger(availableNow=True).start()
    query.awaitTermination()
    names = [c for c in changed.columns if c not in (by := changed.columns[:len(groups)])]
    try:
        table = spark.read.parquet(output)
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], changed.schema)
    newest = F.max(F.struct("batch", *names)).alias("newest")
    return table.groupBy(*by).agg(newest).select(*by, *[F.col(f"newest.{c}").alias(c) for c in names])

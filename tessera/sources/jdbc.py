"""Partitioned reads from relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    where: str | None = None,
    limit: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``schema.table`` as ``partitions`` parallel range queries on ``column``.

    Spark turns the bounds into strides (the first and last strides are
    open-ended, so no row is missed at the edges and none is read twice).
    ``where`` is pushed down as SQL; ``limit`` keeps the first n rows by
    ``column``, which Spark evaluates as a distributed top-n.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    if where:
        df = df.where(where)
    if limit is not None:
        df = df.orderBy(column).limit(int(limit))
    return df

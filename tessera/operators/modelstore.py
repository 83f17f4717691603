"""Saved models under the shared work folder, found through an append-only registry.

Every save writes a new folder and appends one row (name, data tag, training
files, path, time) to the registry table; loading picks the newest row whose
training files are unchanged.  Nothing is ever
overwritten or deleted, so a failed save cannot damage the last good model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.session import data_tag, run_path, work_path

REGISTRY_SCHEMA = "name string, data_tag string, inputs string, path string, saved_at timestamp_ntz"
#: The table that models learn from, by the first word of their names.
TRAINING_TABLES = {"driver": "brake_events", "heart": "heart_patients", "tumour": "tumour_scans"}


def registry_path(spark: SparkSession) -> str:
    return work_path(spark, "models", "registry")


def new_model_path(spark: SparkSession, name: str, data_dir: str) -> str:
    return run_path(spark, "models", name, data_tag(data_dir))


def training_inputs(spark: SparkSession, name: str, data_dir: str) -> str:
    """A fingerprint of the files a model learns from: their number, size and times."""
    path = f"{data_dir.rstrip('/')}/{TRAINING_TABLES[name.split('_')[0]]}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    marks = F.xxhash64(F.element_at(F.split("path", "/"), -1), "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(marks)).first()))


def register(spark: SparkSession, name: str, data_dir: str, path: str) -> None:
    """Record a saved model (append-only)."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    row = spark.createDataFrame([(name, data_tag(data_dir), training_inputs(spark, name, data_dir), path, now)], REGISTRY_SCHEMA)
    row.write.mode("append").parquet(registry_path(spark))


def save_model(spark: SparkSession, model: PipelineModel, name: str, data_dir: str,
               tables: dict[str, DataFrame] | None = None) -> str:
    """Save a fitted pipeline in a new folder, with tables about it, register it and return the folder."""
    path = new_model_path(spark, name, data_dir)
    model.write().save(path)
    for table, rows in (tables or {}).items():
        rows.write.parquet(f"{path}/{table}")
    register(spark, name, data_dir, path)
    return path


def latest_path(spark: SparkSession, name: str, data_dir: str) -> str | None:
    """Folder of the newest model ``name`` that learned from the files now in ``data_dir``, if any."""
    try:
        reg = spark.read.parquet(registry_path(spark))
    except AnalysisException:
        return None
    row = (reg.filter((F.col("name") == name) & (F.col("data_tag") == data_tag(data_dir))
                      & (F.col("inputs") == training_inputs(spark, name, data_dir)))
           .orderBy(F.col("saved_at").desc(), F.col("path").desc()).first())
    return None if row is None else row["path"]


def load_model(spark: SparkSession, name: str, data_dir: str) -> PipelineModel | None:
    path = latest_path(spark, name, data_dir)
    return None if path is None else PipelineModel.load(path)


def load_or_train(spark: SparkSession, name: str, data_dir: str, train: Callable[[], object]) -> PipelineModel:
    """The newest saved model, or run ``train`` (which saves one) when there is none."""
    model = load_model(spark, name, data_dir)
    if model is None:
        train()
        model = load_model(spark, name, data_dir)
    if model is None:
        raise RuntimeError(f"training did not save a model named {name}")
    return model


def load_or_train_table(spark: SparkSession, name: str, data_dir: str, table: str, train: Callable[[], object]) -> DataFrame:
    """A table saved with the newest model, or run ``train`` first when there is none."""
    path = latest_path(spark, name, data_dir)
    if path is not None:
        try:
            return spark.read.parquet(f"{path}/{table}")
        except AnalysisException:  # a model saved without the table
            pass
    train()
    return spark.read.parquet(f"{latest_path(spark, name, data_dir)}/{table}")

"""Files that tasks write to and read from the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from tessera.session import run_path


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's files below the shared working folder."""
    return run_path(spark, kind)


def new_file(folder: str, suffix: str) -> str:
    """A name no other task attempt uses; only files a finished task reports are ever read."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_new(path: str):
    """An output stream for a file in the shared folder (local, HDFS, S3 or GCS)."""
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """A seekable input file in the shared folder."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)

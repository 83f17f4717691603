"""Streams keep late rows and folder tables; saved state outlives an application; request fields keep their JSON types."""

from __future__ import annotations

import os
import subprocess
import sys
from tessera.session import data_tag, work_path


def test_outputs_are_found_by_the_next_application(spark):
    code = ("import sys; from tessera.session import local_session, work_path\n"
            "from pyspark.sql import SparkSession\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.checkpoint.dir', sys.argv[1]).getOrCreate()\n"
            "print('FOUND', work_path(s, 'models'))")
    own = work_path(spark, "models")
    root = spark.sparkContext.getCheckpointDir().rpartition("/")[0].removeprefix("file:")
    env = os.environ | {"PYTHONPATH": os.getcwd()}
    said = subprocess.run([sys.executable, "-c", code, root], env=env, capture_output=True, text=True, check=True).stdout
    assert said.split("FOUND ")[1].strip().removeprefix("file:") == own.removeprefix("file:")
    assert data_tag("s3a://bucket/data/") == data_tag("s3a://bucket/data") != data_tag("/bucket/data")

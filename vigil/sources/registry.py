"""Stored model versions, one of which is the champion.

Below the registry's folder every version has a path of its own, and every promotion
adds a small table that names the new champion.  A table counts once Spark has
marked it as complete, so readers see either the old champion or the new one, also
when a promotion fails half-way."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

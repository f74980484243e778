"""Queries that read and write the video log in text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitscope.operators.aggregates import Stat, with_group_stats
from habitscope.sources.tables import read_table
from habitscope.storage import new_shared_path

"""Reports and the score log: small outputs whose size depends on parameters, not on data volume."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from habitscope.sources.schemas import to_ddl
from habitscope.storage import get_persistent_dir


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    arrow_table = pa.table(
        {name: [record[name] for record in records] for name in schema}
    )
    return spark.createDataFrame(arrow_table, to_ddl(schema))


def default_score_log_path(spark: SparkSession) -> str:
    """Return the score log path used by all runs that share a storage directory."""
    return f"{get_persistent_dir(spark)}/habitscope/score-log"


def append_to_score_log(scores: DataFrame, log_path: str, model_name: str) -> DataFrame:
    """Append one run's scores to a JSON Lines log and return them as read back from the log.

    Each run writes to its own partition directory, so concurrent runs cannot conflict.
    """
    run_dir = f"{log_path}/run={uuid.uuid4()}"
    metadata_columns = {"model_name": lit(model_name), "logged_at": current_timestamp()}
    scores.withColumns(metadata_columns).write.json(run_dir, ignoreNullFields=False)
    return scores.sparkSession.read.schema(scores.schema).json(run_dir)


def read_score_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all logged scores, including the `run`, `model_name` and `logged_at` columns."""
    return spark.read.json(log_path)

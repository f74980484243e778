"""Independent reference implementations and assertions for verifying Spark results."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from habitscope.sources.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUC by comparing every pair of positive and negative examples."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return (signs.mean() + 1) / 2


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            values = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(*values, rtol=1e-9, atol=2e-9, err_msg=name)
        else:
            assert actual[name].equals(expected[name]), f"values of {name}"


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Drop time zones and sort by non-float columns first, then by rounded float columns."""
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    assert len(columns) == table.num_columns, "repeated column names"
    float_keys = {
        n: pc.round(c, 6) for n, c in columns.items() if pa.types.is_floating(c.type)
    }
    sort_keys = {
        **{n: c for n, c in columns.items() if n not in float_keys},
        **float_keys,
    }
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return pa.table(columns).take(indices)

"""Schemas of all input tables, with columns in file order."""

from __future__ import annotations

from collections.abc import Mapping

VIDEO_LOG_SCHEMA = {
    "uid": "bigint",
    "gender": "string",
    "age": "string",
    "education": "string",
    "territory_code": "string",
    "whether_to_keep": "string",
    "installation_channel": "string",
    "vid": "bigint",
    "classification": "string",
    "tag": "string",
    "creator": "string",
    "upload_time": "bigint",
    "video_duration": "string",
    "is_show": "string",
    "is_click": "string",
    "recommended_type": "string",
    "video_playback_time": "string",
    "timestamp_of_behavior": "bigint",
    "is_comment": "string",
    "is_like": "string",
    "is_forward": "string",
}

EMBEDDING_COLUMNS = [
    f"{entity}_emb_{i}" for entity in ("class", "creator", "tag") for i in range(4)
]

TABLE_SCHEMAS = {
    "video_log": VIDEO_LOG_SCHEMA,
    "video_log_test": {
        name: dtype
        for name, dtype in VIDEO_LOG_SCHEMA.items()
        if name != "whether_to_keep"
    },
    "video_log_lines": {"line": "string"},
    "keep_priors": {
        "lookup_name": "string",
        "category": "string",
        "keep_proba": "double",
    },
    "user_embeddings": {"uid": "bigint", **dict.fromkeys(EMBEDDING_COLUMNS, "double")},
    "travel_actions": {
        "userid": "bigint",
        "action_type": "int",
        "action_time": "bigint",
        "origin": "string",
    },
    "order_history": {
        "userid": "bigint",
        "orderid": "bigint",
        "order_time": "bigint",
        "order_type": "int",
        "country": "string",
        "continent": "string",
        "origin": "string",
    },
    "user_comments": {
        "userid": "bigint",
        "orderid": "bigint",
        "rating": "double",
        "remarks": "string",
        "origin": "string",
    },
    "user_profiles": {
        "userid": "bigint",
        "gender": "string",
        "province": "string",
        "age": "string",
        "origin": "string",
    },
    "order_future": {"userid": "bigint", "order_type": "int", "origin": "string"},
    "external_features": {
        "userid": "bigint",
        **{f"ext_{i}": "double" for i in range(1, 5)},
        "future_order_type": "int",
        "origin": "string",
    },
}

# Fixed, non-feature columns of the feature tables supplied by other teams. The feature columns
# declared above are the usual ones, but any numeric columns may replace them.
NON_FEATURE_COLUMNS = {
    "user_embeddings": ("uid",),
    "external_features": ("userid", "future_order_type", "origin"),
}

# Units per second for each epoch timestamp column.
TIME_UNITS_PER_SECOND = {
    "timestamp_of_behavior": 1000,
    "upload_time": 1,
    "action_time": 1,
    "order_time": 1,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())

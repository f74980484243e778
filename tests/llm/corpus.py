"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import create_df

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
LONG_TEXT = " ".join(f"w{n * n % 9973}" + "\n" * (n % 17 == 0) for n in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   Words ",
    "ÉCOLE école İstanbul ΣΑΣ 漢字 🙂",
    "no\u00a0break\u2003here \u0085 \x1c nul\x00byte",
    "it's <|endoftext|> 3.14, 'quoted'...\n\n\tend. ",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a b c d e a b c d e f " * 3,
    "x" * 3_000,
    LONG_TEXT,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "groups",
        "rate",
        "copies",
        "content_hash",
        "fingerprint",
        "component_id",
    ),
    *(
        "kept",
        "n_words",
        "n_tokens",
        "found",
        "tag",
        "key",
        "count",
        "score",
        "stream",
        "lines",
    ),
    *(
        "digest",
        "family",
        "part",
        "id",
        "vector",
        "_salt",
        "_right_doc_id",
        "dotted.name",
    ),
)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, nulls in each column, a duplicate and min/max IDs."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        rows[9],
        (None, "a row without an id", None, None),
        (-(2**63), "the least id", None, "s0"),
        (2**63 - 1, "the least id", "en", None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return add_conflicting_columns(create_df(spark, rows, **COLUMNS))


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def make_near_duplicates(text: str, count: int) -> list[str]:
    """Return ``count`` copies of the text, each with two words replaced by random strings."""
    rng, duplicates = random.Random(count), []
    for _ in range(count):
        tokens = words(text)
        for index in rng.sample(range(len(tokens)), 2):
            tokens[index] = "".join(rng.choices("aehinorst", k=6))
        duplicates.append(" ".join(tokens))
    return duplicates


def load_texts_by_label(data_dir: str) -> dict[int | None, list[str]]:
    """Return the English texts grouped by quality label, with unlabeled texts under None."""
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    texts_by_label = {0: [], 1: [], None: []}
    for row in read_parquet_rows(data_dir):
        if row["lang"] == "en":
            texts_by_label[labels.get(row["doc_id"])].append(row["text"])
    return texts_by_label


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    adjacency = {node: set() for node in nodes}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids

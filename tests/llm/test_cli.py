"""Tests for the CLI. The chat turns and the in-house license are synthetic."""

from __future__ import annotations

import json

import pytest

from habitscope.llm.cli import main
from habitscope.llm.queries import PACKING_TOKENIZER, tokenizer_path
from tests.frames import create_df, collect_sorted
from tests.llm.corpus import create_numbered_documents


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on tables under ``tmp_path`` and reads its output."""

    def run_command(command, input_table, output_table, *options):
        main(
            [
                command,
                str(tmp_path / input_table),
                str(tmp_path / output_table),
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / output_table))

    return run_command


def test_documents_to_shards_pipeline_preserves_token_count(run, small_tables):
    tokenizer_args = "--tokenizer", tokenizer_path(PACKING_TOKENIZER)
    clean_df = run("quality", f"{small_tables}/documents.parquet", "clean")
    deduped_df = run("dedup", "clean", "unique")
    assert 0 < deduped_df.count() < clean_df.count()

    source = deduped_df.first().source
    mixed_df = run("mix", "unique", "mixed", "--weights", json.dumps({source: 1}))
    assert set(collect_sorted(mixed_df, "source")) == {(source,)}

    token_counts = run("tokens", "mixed", "counted", *tokenizer_args).collect()
    run("pack", "mixed", "packed", *tokenizer_args, "--end-id", "1", "--length", "256")
    sharded_rows = run(
        "shard", "packed", "shards", "--shards", "2", "--key", "sequence_id"
    ).collect()
    assert sum(row.n_tokens for row in sharded_rows) == sum(
        row.n_tokens + 1 for row in token_counts
    )
    assert {row.shard for row in sharded_rows} == {0, 1}

    with pytest.raises(FileExistsError):
        run("dedup", "clean", "unique")


def test_licenses_and_score_commands_report_per_document(spark, run, tmp_path):
    texts_path = str(tmp_path / "texts")
    catalog_path = str(tmp_path / "catalog")
    create_numbered_documents(
        spark, ["For staff only", "Released under the MIT License"]
    ).write.parquet(texts_path)
    custom_licenses = [("for staff only", "House", "internal")]
    create_df(
        spark, custom_licenses, text="string", license_id="string", family="string"
    ).write.parquet(catalog_path)

    scanned_df = run("licenses", "texts", "scanned", "--catalog", catalog_path)
    assert collect_sorted(scanned_df, "doc_id", "licenses") == [
        (0, ["House"]),
        (1, ["MIT"]),
    ]
    scores_df = run("score", "texts", "scores", "--train", texts_path)
    assert collect_sorted(scores_df, "doc_id", "n_tokens", "n_known") == [
        (0, 4, 4),
        (1, 6, 6),
    ]


def test_quality_report_computes_perplexity_from_training_corpus(spark, run, tmp_path):
    train_text = "the cat sat on the mat and then it went to sleep"
    create_numbered_documents(spark, [train_text]).write.parquet(
        str(tmp_path / "trusted")
    )
    reversed_text = " ".join(reversed(train_text.split()))
    create_numbered_documents(spark, [train_text, reversed_text]).write.parquet(
        str(tmp_path / "texts")
    )
    report_df = run(
        "quality", "texts", "judged", "--train", str(tmp_path / "trusted"), "--report"
    )
    perplexity = dict(collect_sorted(report_df, "doc_id", "perplexity"))
    assert perplexity[0] < 2 and perplexity[1] > 10


def test_chats_command_accepts_custom_markers(spark, run, tmp_path):
    key_schema = dict.fromkeys(("conv_id", "turn", "message_id", "seq"), "bigint")
    payload_schema = dict.fromkeys(("kind", "role", "text"), "string")
    events_df = create_df(
        spark, [(1, 0, 0, 0, "message", "user", "hi")], **key_schema, **payload_schema
    )
    events_df.write.parquet(str(tmp_path / "events"))
    formatted_df = run(
        "chats", "events", "chats", "--opening", "<s>", "--closing", "</s>"
    )
    assert collect_sorted(formatted_df, "text") == [("<s>user\nhi</s>\n",)]


def test_embeddings_command_clusters_similar_vectors(spark, run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0])]
    vectors_df = create_df(spark, rows, vec_id="bigint", embedding="array<double>")
    vectors_df.write.parquet(str(tmp_path / "vectors"))
    clusters_df = run("embeddings", "vectors", "groups")
    assert collect_sorted(clusters_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]

"""Run a corpus operator from one Parquet table to a new one."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from habitscope.llm.chat_events import format_chats
from habitscope.llm.chat_template import ChatTemplate
from habitscope.llm.embedding_dedup import EmbeddingSearch, find_embedding_duplicates
from habitscope.llm.kneser_ney import fit_kneser_ney
from habitscope.llm.licenses import build_default_catalog, scan_licenses
from habitscope.llm.lm_scoring import (
    ScoringSettings,
    fit_language_model,
    score_documents,
)
from habitscope.llm.mixing import Mixture, Weights, mix_documents
from habitscope.llm.packing import pack_documents
from habitscope.llm.quality import QualityRules, drop_low_quality, judge_documents
from habitscope.llm.queries import SEQUENCE_TOKENS, SHARDS
from habitscope.llm.sharding import ShardLayout, write_shards
from habitscope.llm.simhash import (
    MAX_DISTANCE,
    drop_near_duplicates,
    near_duplicate_groups,
)
from habitscope.llm.token_counts import count_tokens
from habitscope.session import build_session
from habitscope.storage import require_unused_path


def tokens(documents: DataFrame, output: str, tokenizer: str) -> None:
    """Count every document's bytes and tokens."""
    count_tokens(documents, tokenizer).write.parquet(output)


def quality(
    documents: DataFrame, output: str, min_words: int, train: str | None, report: bool
) -> None:
    """Keep the documents that pass the repetition rules and their language's perplexity band."""
    operator = judge_documents if report else drop_low_quality
    model = (
        fit_kneser_ney(documents.sparkSession.read.parquet(train)) if train else None
    )
    operator(documents, QualityRules(min_words=min_words), model).write.parquet(output)


def dedup(documents: DataFrame, output: str, max_distance: int, report: bool) -> None:
    """Keep one document of each group of near SimHash fingerprints."""
    operator = near_duplicate_groups if report else drop_near_duplicates
    operator(documents, max_distance=max_distance).write.parquet(output)


def mix(
    documents: DataFrame,
    output: str,
    weights: Weights,
    total_share: float,
    max_copies: int,
) -> None:
    """Drop and repeat documents until the sources' words follow the weights."""
    mix_documents(documents, Mixture(weights, total_share, max_copies)).write.parquet(
        output
    )


def pack(
    documents: DataFrame,
    output: str,
    tokenizer: str,
    length: int,
    end_id: int,
    pad_id: int,
) -> None:
    """Tokenize the documents and pack them into training sequences."""
    pack_documents(documents, tokenizer, length, end_id, pad_id).write.parquet(output)


def shard(rows: DataFrame, output: str, shards: int, key: str) -> None:
    """Write any table as even shards, one folder each."""
    write_shards(rows, ShardLayout.even(shards), output, key)


def licenses(documents: DataFrame, output: str, catalog: str | None) -> None:
    """List the licences that every document carries."""
    spark = documents.sparkSession
    known = build_default_catalog(spark)
    if catalog:
        known = known.union(spark.read.parquet(catalog).select(*known.columns))
    scan_licenses(documents, known).write.parquet(output)


def score(documents: DataFrame, output: str, train: str, order: int) -> None:
    """Score every document under an n-gram model of the documents in --train."""
    corpus = documents.sparkSession.read.parquet(train)
    model = fit_language_model(corpus, ScoringSettings(order=order))
    score_documents(documents, model).write.parquet(output)


def chats(events: DataFrame, output: str, opening: str, closing: str) -> None:
    """Fold a chat event log into training text with a loss mask."""
    format_chats(events, ChatTemplate(opening, closing)).write.parquet(output)


def embeddings(vectors: DataFrame, output: str, threshold: float) -> None:
    """Group the vectors that are linked by a high cosine."""
    find_embedding_duplicates(vectors, EmbeddingSearch(threshold)).write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m habitscope.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, **defaults: float | str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("table", help="the Parquet table to read")
        command.add_argument("output", help="a path that does not exist yet")
        for name, value in defaults.items():
            option = f"--{name.replace('_', '-')}"
            text = "default: %(default)r"
            command.add_argument(option, type=type(value), default=value, help=text)
        return command

    packer = add(pack, length=SEQUENCE_TOKENS, pad_id=0)
    packer.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    for command in (add(tokens), packer):
        command.add_argument(
            "--tokenizer", required=True, help="a local .json or .model file"
        )
    judge = add(quality, min_words=QualityRules.min_words)
    judge.add_argument(
        "--train", help="trusted documents to fit the perplexity model on"
    )
    for command in (judge, add(dedup, max_distance=MAX_DISTANCE)):
        command.add_argument(
            "--report", action="store_true", help="write verdicts, not documents"
        )
    mixer = add(mix, total_share=Mixture.total_share, max_copies=Mixture.max_copies)
    mixer.add_argument(
        "--weights", type=json.loads, required=True, help='as JSON: {"web": 5}'
    )
    add(shard, shards=SHARDS, key="doc_id")
    add(licenses).add_argument(
        "--catalog", help="a table of more license_id, family and text rows"
    )
    scorer = add(score, order=ScoringSettings.order)
    scorer.add_argument("--train", required=True, help="the documents to learn from")
    add(chats, opening=ChatTemplate.opening, closing=ChatTemplate.closing)
    add(embeddings, threshold=EmbeddingSearch.threshold)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark = SparkSession.getActiveSession() or build_session(
        f"habitscope {job.__name__}"
    )
    require_unused_path(spark, arguments["output"])
    job(spark.read.parquet(arguments.pop("table")), **arguments)

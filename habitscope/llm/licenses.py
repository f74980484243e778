"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines. It ignores case, punctuation, whitespace,
comment markers, list numbers, copyright lines and spelling variants. Any other difference, such as
an added "not", changes the digest, so merely mentioning a license never produces a match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    bool_or,
    btrim,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from habitscope.functions.columns import (
    array_literal,
    with_pushdown_barrier,
    map_literal,
)
from habitscope.llm.documents import DOC_ID, TEXT
from habitscope.llm.license_catalog import (
    FAMILIES,
    GRANT_PHRASES,
    NOTICE_VERBS,
    RIGHTS_RESERVED,
    RIGHTS_RESERVED_ID,
    iter_license_texts,
)
from habitscope.operators.joins import LookupTable
from habitscope.sources.reports import create_report_df

# Maps equivalent words and stems to their canonical form.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_MARK = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
# A copyright statement runs to the end of its line, or to a notice or license on the same line.
_STATEMENT_END = "|".join([r"\n", RIGHTS_RESERVED, *NOTICE_VERBS, *GRANT_PHRASES])
_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)]"
_LIST_NUMBER = _NUMBER + r"(?=[ \t]++[\p{L}\"])"
# Rewrapping can put a list number right after the previous sentence. After "v." it is a version.
_INLINE_LIST_NUMBER = rf"[.:;](?<!v\.)[ \t]++{_NUMBER}(?=\s)"
_IGNORED = (
    rf"{_LINE_START}(?:{_COPYRIGHT_MARK}[^\n]*?(?={_STATEMENT_END})|{_LIST_NUMBER})"
)

# Length of the canonical prefix used to detect a license embedded in a longer text.
PREFIX_CHARS = 8
# Bounds the prefix index sent to every task. The SPDX list has under a thousand texts.
MAX_WORDINGS = 20_000

_DOCUMENT = "document"
_PASSAGE = "passage"

# Maps each prefix to the byte lengths of the canonical license texts that start with it.
PrefixIndex = Mapping[str, Sequence[int]]


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in `license_id`, `family` and `text` rows. Append rows to detect more."""
    columns = {"license_id": "string", "family": "string", TEXT: "string"}
    return create_report_df(spark, iter_license_texts(), columns)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the whole text's canonical form."""
    return _digest(_unwrap_lines(_canonical_lines(text)))


def scan_licenses(
    documents_df: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Match each document and its paragraphs, lines and passages against the license catalog.

    A passage is a run of complete lines with the same prefix and length as a multiline catalog
    text, such as a license at the end of a README. If a passage matches, "all rights reserved"
    is treated as part of the copyright statement and is not reported.

    Returns `doc_id`, the text's `canonical_sha256`, the sorted `licenses` found, the strictest
    `family` among them, and `is_license_text`: whether the whole text is a license, in which case
    only that license is reported. A family outside `FAMILIES` ranks as the strictest.

    Null, empty and unmatched texts have no licenses and a null family. Rows with the same id
    (including null) and the same canonical text are deduplicated. An empty input produces an
    empty result.
    """
    catalog = (
        build_default_catalog(documents_df.sparkSession) if catalog is None else catalog
    )
    lines_df = documents_df.select(DOC_ID, _canonical_lines(col(TEXT)).alias("lines"))
    hashed_df = lines_df.withColumns(
        {
            "canonical_sha256": _digest(_unwrap_lines(col("lines"))),
            "each_line": array_remove(split("lines", "\n"), ""),
        }
    )
    scopes_df = hashed_df.select(
        DOC_ID,
        "canonical_sha256",
        inline_outer(_candidate_digests(_build_prefix_index(catalog))),
    )
    candidates_df = scopes_df.withColumn("digest", explode("digests")).drop("digests")

    is_document = col("scope") == _DOCUMENT
    is_match = isnotnull("license_id")
    matches_df = (
        _build_digest_lookup(catalog)
        .attach_to(candidates_df, ["digest"])
        .filter(is_match | is_document)
    )
    match = when(is_match, struct("strictness", "family", "license_id"))
    document_match = F.max(when(is_document, match))
    all_matches = collect_set(match)
    has_passage_match = bool_or(is_match & (col("scope") == _PASSAGE))
    grants = F.filter(all_matches, lambda x: x["license_id"] != RIGHTS_RESERVED_ID)
    embedded_matches = when(has_passage_match, grants).otherwise(all_matches)
    reported_matches = when(
        document_match.isNotNull(), array(document_match)
    ).otherwise(embedded_matches)
    return matches_df.groupBy(DOC_ID, "canonical_sha256").agg(
        sort_array(array_distinct(reported_matches["license_id"])).alias("licenses"),
        array_max(reported_matches)["family"].alias("family"),
        document_match.isNotNull().alias("is_license_text"),
    )


def _build_digest_lookup(catalog: DataFrame) -> LookupTable:
    """Build a digest-to-license lookup, keeping the strictest license for duplicate digests."""
    family_rank = array_position(array_literal(FAMILIES, "string"), col("family"))
    strictness = (
        when(family_rank > 0, family_rank)
        .otherwise(len(FAMILIES) + 1)
        .alias("strictness")
    )
    lines_df = catalog.withColumn(
        "lines", with_pushdown_barrier(_canonical_lines(col(TEXT)))
    )
    digests_df = lines_df.groupBy(
        _digest(_unwrap_lines(col("lines"))).alias("digest")
    ).agg(F.max(struct(strictness, "family", "license_id")).alias("match"))
    return LookupTable.of(
        digests_df.filter(col("digest") != _digest(lit(""))).select("digest", "match.*")
    )


def _build_prefix_index(catalog: DataFrame) -> PrefixIndex:
    multiline_df = catalog.filter(btrim(TEXT, lit("\r\n ")).contains("\n"))
    canonical = _unwrap_lines(col("lines"))
    lines_df = multiline_df.select(
        with_pushdown_barrier(_canonical_lines(col(TEXT))).alias("lines")
    )
    prefix_sizes_df = lines_df.select(
        _extract_prefix(canonical), octet_length(canonical)
    )
    rows = prefix_sizes_df.limit(MAX_WORDINGS + 1).collect()
    if len(rows) > MAX_WORDINGS:
        raise ValueError(
            f"A catalog may hold at most {MAX_WORDINGS} texts of several lines"
        )
    prefix_index: dict[str, list[int]] = {}
    for prefix, size in sorted(set(rows)):
        prefix_index.setdefault(prefix, []).append(size)
    return prefix_index


def _extract_prefix(canonical: Column) -> Column:
    return substring(canonical, 1, PREFIX_CHARS)


def _canonical_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for matching, preserving newlines."""
    # Patterns that start with a newline match much faster than those anchored with ^.
    text = lower(concat_ws("", lit("\n"), text, lit("\n")))
    for variant, replacement in SPELLINGS.items():
        text = replace(text, lit(variant), lit(replacement))
    text = regexp_replace(regexp_replace(text, _IGNORED, "\n"), _INLINE_LIST_NUMBER, "")
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _unwrap_lines(lines: Column) -> Column:
    """Join canonical lines. In longer texts, strip "all rights reserved" as copyright boilerplate."""
    joined = replace(lines, lit("\n"))
    stripped = _strip_rights_reserved(joined)
    return when(octet_length(lines) > 2 * len(RIGHTS_RESERVED), stripped).otherwise(
        joined
    )


def _strip_rights_reserved(canonical: Column) -> Column:
    return replace(canonical, lit(RIGHTS_RESERVED.replace(" ", "")))


def _candidate_digests(prefix_index: PrefixIndex) -> Column:
    """Return the digests of a document and its passages, multiline paragraphs and lines."""
    trimmed = btrim("lines", lit("\n"))
    paragraphs = F.filter(
        split(trimmed, "\n\n+"), lambda paragraph: paragraph.contains("\n")
    )
    digests_by_scope = {
        _DOCUMENT: array("canonical_sha256"),
        _PASSAGE: _passage_digests(col("each_line"), prefix_index),
        "paragraph": when(
            trimmed.contains("\n\n"),
            transform(paragraphs, lambda paragraph: _digest(_unwrap_lines(paragraph))),
        ),
        "line": transform("each_line", _digest),
    }
    return array(
        *(
            struct(lit(scope).alias("scope"), digests.alias("digests"))
            for scope, digests in digests_by_scope.items()
        )
    )


def _passage_digests(lines: Column, prefix_index: PrefixIndex) -> Column:
    """Hash each run of lines that starts with an indexed prefix and reaches one of its sizes."""
    sizes_by_prefix = map_literal(prefix_index, "array<int>")

    def hash_passages_at(line: Column, index: Column) -> Column:
        def hash_passage(size: Column) -> Column:
            def append_line(passage: Column, next_line: Column) -> Column:
                is_incomplete = octet_length(passage) < size
                return when(
                    is_incomplete, concat(passage, _strip_rights_reserved(next_line))
                ).otherwise(passage)

            return aggregate(
                F.slice(lines, index + 1, size), lit(""), append_line, _digest
            )

        digests = transform(sizes_by_prefix[_extract_prefix(line)], hash_passage)
        return when(_extract_prefix(line).isin(list(prefix_index)), digests).otherwise(
            array()
        )

    return flatten(transform(lines, hash_passages_at))


def _digest(canonical: Column) -> Column:
    return sha2(canonical, 256)

"""Distributed TF-IDF and truncated SVD for a small batch of sparse matrices.

Each matrix is hash-partitioned by row into blocks of bounded size. A matrix product joins each
block with the vectors of its terms and sums the partial results. Neither the rows nor the terms
need to fit on one machine, and iterations never shuffle matrix entries or row vectors.
Only small Gram matrices are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from habitscope.functions.columns import map_literal
from habitscope.operators.combine import union_by_name
from habitscope.operators.joins import lookup_join
from habitscope.storage import materialize

MATRIX, ROW, TERM = "matrix", "row", "term"
BLOCK = "block"
OCCURRENCES_PER_BLOCK = 3_000_000
# Maximum residual norm of a converged component, relative to its eigenvalue.
TOLERANCE = 0.003
# A random initialization can have small residuals before a larger component has been found.
MIN_ITERATIONS = 3
MAX_ITERATIONS = 300
# Oversampling makes the requested components converge much faster.
OVERSAMPLING_VECTORS = 20

# Rounding-error thresholds, relative to the largest eigenvalue, for eigenvalues, residual norms
# and Gram matrix inversion.
_EIGENVALUE_EPSILON = 1e-12
_RESIDUAL_EPSILON = 1e-7
_GRAM_EPSILON = 1e-8


class SparseMatrices(NamedTuple):
    """TF-IDF matrices: term counts times IDF (the `rarity` column), with L2-normalized rows.

    Each record in `blocks` lists its `rows` and stores `entries` in COO format as three uint32
    arrays: row indices, term indices and counts. `routes` maps each term to its local index
    (`place`) in every block that contains it. Both `routes` and `terms` use numeric term ids.
    """

    blocks: DataFrame
    block_count: int
    routes: DataFrame
    terms: DataFrame


def tf_idf(
    occurrences: DataFrame, block_size: int = OCCURRENCES_PER_BLOCK
) -> SparseMatrices:
    """Compute TF-IDF weights for each matrix, row and term, with L2-normalized rows.

    Weights are proportional to the term count times 1 + ln((1 + rows) / (1 + rows with the term)).
    """
    totals = occurrences.groupBy(MATRIX).count().collect()
    block_counts = {name: total // block_size + 1 for name, total in totals}
    block_count = max(sum(block_counts.values()), 1)
    block_id = pmod(xxhash64(ROW), map_literal(block_counts, "bigint")[F.col(MATRIX)])
    counts = occurrences.groupBy(MATRIX, ROW, TERM).count().withColumn(BLOCK, block_id)
    blocks = materialize(_pack_blocks(counts.repartition(block_count, MATRIX, BLOCK)))

    block_terms = blocks.select(
        MATRIX, BLOCK, posexplode("terms").alias("place", "listed")
    )
    block_terms = block_terms.select(MATRIX, BLOCK, "place", "listed.*")
    row_counts = blocks.groupBy(MATRIX).agg(F.sum(size("rows")).alias("rows"))
    terms = lookup_join(
        block_terms.groupBy(MATRIX, TERM).agg(F.sum("users").alias("users")),
        row_counts,
        [MATRIX],
    )
    idf = (1 + log((1 + F.col("rows")) / (1 + F.col("users")))).alias("rarity")
    terms = materialize(
        terms.select("*", idf, monotonically_increasing_id().alias("number"))
    )
    term_id = F.col("number").alias(TERM)
    routes = lookup_join(
        block_terms, terms.select(MATRIX, TERM, "number"), [MATRIX, TERM]
    )
    routes = materialize(routes.select(MATRIX, BLOCK, "place", term_id))
    terms = terms.select(MATRIX, term_id, "rarity")
    return SparseMatrices(blocks.drop("terms"), block_count, routes, terms)


def compute_truncated_svd(matrices: SparseMatrices, k: int) -> DataFrame:
    """Project each matrix row onto the top `k` right singular vectors, as a `vector` column.

    Components beyond a matrix's rank are 0, and signs are arbitrary.
    """
    partitioned_blocks = matrices.blocks.repartition(
        matrices.block_count, MATRIX, BLOCK
    )
    matrices = matrices._replace(
        blocks=partitioned_blocks.persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        partitioned_blocks.count()
        return materialize(
            _multiply_matrices(
                matrices, _compute_right_singular_vectors(matrices, k), ROW, k
            )
        )
    finally:
        partitioned_blocks.unpersist()


def _compute_right_singular_vectors(matrices: SparseMatrices, k: int) -> DataFrame:
    """Compute the top `k` right singular vectors with restarted block Lanczos, one row per term.

    Between iterations, `vector` holds the current Ritz vectors, their images under A^T A, and `k`
    new search directions. Converged matrices are excluded from later iterations.
    """
    state_width = 2 * (k + OVERSAMPLING_VECTORS)
    # Seed by block and local index, because term ids depend on the partitioning.
    seeds = matrices.routes.groupBy(TERM).agg(
        F.min(struct(BLOCK, "place")).alias("seed")
    )
    random_values = array(*(xxhash64("seed", lit(n)) / 2.0**63 for n in range(k)))
    initial_vector = concat(array_repeat(lit(0.0), state_width), random_values)
    terms = (
        matrices.terms.join(seeds, TERM)
        .withColumn("vector", initial_vector)
        .drop("seed")
    )
    terms, converged_dfs = materialize(terms), []
    for iteration in range(1, MAX_ITERATIONS + 1):
        directions = terms.withColumn("vector", F.slice("vector", state_width + 1, k))
        images = _multiply_matrices(matrices, directions, TERM, k).withColumnRenamed(
            "vector", "image"
        )
        terms = lookup_join(terms, images, [TERM]).withColumn(
            "vector", concat("vector", "image")
        )
        terms = materialize(terms.drop("image"))
        converged_transforms, restart_transforms = {}, {}
        for name, gram in _compute_gram_matrices(terms, state_width + 2 * k).items():
            transform, has_converged = _compute_restart_transform(gram, k)
            if has_converged and iteration >= MIN_ITERATIONS:
                converged_transforms[name] = transform[:, :k]
            else:
                restart_transforms[name] = transform
        if converged_transforms or not restart_transforms:
            converged_dfs.append(_transform_vectors(terms, converged_transforms))
        if not restart_transforms:
            return union_by_name(converged_dfs)
        terms = _transform_vectors(terms, restart_transforms)
        is_active = F.col(MATRIX).isin(*restart_transforms)
        matrices = matrices._replace(
            blocks=matrices.blocks.filter(is_active),
            routes=matrices.routes.filter(is_active),
        )
    raise ArithmeticError(
        f"The components did not settle in {MAX_ITERATIONS} iterations"
    )


def _pack_blocks(counts: DataFrame) -> DataFrame:
    """Pack each block into one row, with its `terms` and their local document counts (`users`)."""

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        rows, terms = (
            table[name].combine_chunks().dictionary_encode() for name in (ROW, TERM)
        )
        sort_order = pc.sort_indices(terms.dictionary).to_numpy()
        term_idx = np.argsort(sort_order)[terms.indices.to_numpy()]
        entries = np.array(
            [rows.indices.to_numpy(), term_idx, table["count"].to_numpy()], np.uint32
        )
        vocab = [terms.dictionary.take(sort_order), np.bincount(term_idx)]
        vocab = pa.StructArray.from_arrays(vocab, [TERM, "users"])
        lists = (
            pa.ListArray.from_arrays([0, len(arr)], arr)
            for arr in (rows.dictionary, vocab)
        )
        columns = [*([part.as_py()] for part in key), *lists, [entries.tobytes()]]
        return pa.table(columns, [MATRIX, BLOCK, "rows", "terms", "entries"])

    dtypes = dict(counts.dtypes)
    schema = (
        f"{MATRIX} string, {BLOCK} bigint, rows array<{dtypes[ROW]}>, "
        f"terms array<struct<{TERM}: {dtypes[TERM]}, users: bigint>>, entries binary"
    )
    return counts.groupBy(MATRIX, BLOCK).applyInArrow(pack_block, schema)


def _multiply_matrices(
    matrices: SparseMatrices, terms: DataFrame, key_col: str, width: int
) -> DataFrame:
    """Multiply the term vectors by each matrix A if `key_col` is `ROW`, or by A^T A if `TERM`."""

    def multiply_block(block: pa.Table, block_terms: pa.Table) -> pa.Table:
        block_terms = block_terms.sort_by("place")
        entries = np.frombuffer(block["entries"][0].as_buffer(), np.uint32)
        row_idx, term_idx, counts = entries.reshape(3, -1).astype(np.intp)
        weights = counts * block_terms["rarity"].to_numpy()[term_idx]
        weights /= np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
        columns = (
            pc.list_flatten(block_terms["vector"])
            .to_numpy()
            .reshape(len(block_terms), -1)
            .T
        )
        columns = [
            np.bincount(row_idx, weights * column[term_idx]) for column in columns
        ]
        keys = block["rows"][0].values
        if key_col == TERM:
            columns = [
                np.bincount(term_idx, weights * column[row_idx]) for column in columns
            ]
            keys = block_terms[TERM]
        names = [MATRIX, key_col, *component_cols]
        return pa.table([pa.repeat(block[MATRIX][0], len(keys)), keys, *columns], names)

    block_terms = lookup_join(matrices.routes, terms.drop(MATRIX), [TERM], "inner")
    component_cols = [f"part_{n}" for n in range(width)]
    key_type = (
        "bigint"
        if key_col == TERM
        else matrices.blocks.select(explode("rows")).dtypes[0][1]
    )
    schema = ", ".join(
        [
            f"{MATRIX} string, {key_col} {key_type}",
            *(f"{col} double" for col in component_cols),
        ]
    )
    cogrouped = matrices.blocks.groupBy(MATRIX, BLOCK).cogroup(
        block_terms.groupBy(MATRIX, BLOCK)
    )
    products = cogrouped.applyInArrow(multiply_block, schema)
    if key_col == TERM:
        return products.groupBy(TERM).agg(
            array(*map(F.sum, component_cols)).alias("vector")
        )
    return products.select(MATRIX, ROW, array(*component_cols).alias("vector"))


def _compute_gram_matrices(vectors: DataFrame, width: int) -> dict[str, np.ndarray]:
    """Compute the Gram matrix V^T V of each matrix's vectors and collect it to the driver."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch[MATRIX].unique():
                matrix_vectors = batch["vector"].filter(pc.equal(batch[MATRIX], name))
                values = matrix_vectors.flatten().to_numpy().reshape(-1, width)
                gram = values.T @ values
                yield pa.record_batch({MATRIX: [name.as_py()], "gram": [gram.ravel()]})

    schema = f"{MATRIX} string, gram array<double>"
    partial_grams = vectors.select(MATRIX, "vector").mapInArrow(
        compute_partial_grams, schema
    )
    entries = partial_grams.select(MATRIX, posexplode("gram").alias("place", "value"))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((width, width)))
    for name, index, value in (
        entries.groupBy(MATRIX, "place").agg(F.sum("value")).collect()
    ):
        grams[name].flat[index] = value
    return grams


def _transform_vectors(
    vectors: DataFrame, transforms: Mapping[str, np.ndarray]
) -> DataFrame:
    """Right-multiply each matrix's vectors by its transform, dropping matrices without one."""

    def apply_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, transform in transforms.items():
                group = batch.filter(pc.equal(batch[MATRIX], name))
                values = (
                    group["vector"].flatten().to_numpy().reshape(-1, len(transform))
                    @ transform
                )
                offsets = np.arange(len(group) + 1) * transform.shape[1]
                transformed = pa.ListArray.from_arrays(offsets, values.ravel())
                yield group.drop_columns("vector").append_column("vector", transformed)

    filtered_df = vectors.filter(F.col(MATRIX).isin(list(transforms))).select(
        MATRIX, TERM, "rarity", "vector"
    )
    return filtered_df.mapInArrow(apply_transforms, filtered_df.schema)


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes columns, zeroing linearly dependent directions."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    return eigvecs / np.sqrt(
        np.where(eigvals > _GRAM_EPSILON * eigvals[-1], eigvals, np.inf)
    )


def _compute_restart_transform(gram: np.ndarray, k: int) -> tuple[np.ndarray, bool]:
    """Return the transform to the Ritz vectors, their images and the top `k` normalized residuals.

    `gram` is the Gram matrix of the previous basis, its images, the new directions and their
    images. Also returns whether the top `k` components have converged.
    """
    basis_size = k + OVERSAMPLING_VECTORS
    old_basis, old_images, new_basis, new_images = np.hsplit(
        np.eye(len(gram)), np.cumsum([basis_size, basis_size, k])
    )
    basis = np.hstack([old_basis, new_basis])
    images = np.hstack([old_images, new_images])
    whitening = _compute_whitening_matrix(basis.T @ gram @ basis)
    basis = basis @ whitening
    images = images @ whitening

    eigvals, eigvecs = np.linalg.eigh(basis.T @ gram @ images)
    is_nonzero = eigvals > _EIGENVALUE_EPSILON * eigvals[-1]
    eigvals = (eigvals * is_nonzero)[::-1][:k]
    eigvecs = (eigvecs * is_nonzero)[:, ::-1][:, :basis_size]
    basis, images = basis @ eigvecs, images @ eigvecs

    residuals = images[:, :k] - basis[:, :k] * eigvals
    residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
    is_noise = residual_norms <= _RESIDUAL_EPSILON * eigvals[0]
    transform = np.hstack(
        [basis, images, residuals / np.where(is_noise, np.inf, residual_norms)]
    )
    return transform, bool(np.all(is_noise | (residual_norms <= TOLERANCE * eigvals)))

"""Entropy balancing: find the sampling rates closest to uniform that satisfy token constraints.

Minimising the KL divergence of the mix from the corpus gives each token the rate exp(sum of its
groups' Lagrange multipliers), capped at the maximum rate. The multipliers minimise a convex
dual (Hainmueller, "Entropy Balancing for Causal Effects", 2012). Each Newton step is one Spark
aggregation, which returns only the dual's value, gradient and Hessian.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
)

from habitscope.functions.columns import map_literal

TOLERANCE = 1e-6
MAX_EVALUATIONS = 200

# Scaled by the absolute gradient and added to the Hessian diagonal. The term bounds the step where
# rates are capped and the dual is flat, and vanishes at the solution.
_DAMPING = 0.25


class Constraint(NamedTuple):
    """A group's `target` token count, which must be positive, and initial multiplier `start`.

    Nonzero `slack` makes the constraint soft: the total may deviate by that fraction of the target
    per unit of its multiplier.
    """

    target: float
    slack: float = 0.0
    start: float = 0.0


class Moments(NamedTuple):
    """The corpus-dependent term of the dual, with its gradient and Hessian."""

    value: float
    tokens: np.ndarray
    curvature: np.ndarray


def solve_sampling_rates(
    cells_df: DataFrame, constraints: Mapping[str, Constraint], max_rate: float
) -> Column:
    """Solve for each row's sampling rate in a materialized table with `tokens` and a `groups` array.

    Rows in a group that has no constraint get rate 0.
    """
    group_names = list(constraints)

    def build_log_rate(multipliers: np.ndarray) -> Column:
        multiplier_map = map_literal(
            dict(zip(group_names, multipliers.tolist())), "double"
        )
        return aggregate(
            "groups", lit(0.0), lambda acc, group: acc + multiplier_map[group]
        )

    def compute_moments(multipliers: np.ndarray) -> Moments:
        return _aggregate_moments(
            cells_df.withColumn("tilt", build_log_rate(multipliers)),
            group_names,
            max_rate,
        )

    # Round away the floating-point noise from Spark's nondeterministic summation order.
    log_rate = build_log_rate(
        solve_dual(compute_moments, list(constraints.values())).round(9)
    )
    return when(log_rate.isNotNull(), least(exp(log_rate), lit(max_rate))).otherwise(
        0.0
    )


def solve_dual(
    compute_moments: Callable[[np.ndarray], Moments], constraints: Sequence[Constraint]
) -> np.ndarray:
    """Solve for the multipliers using damped Newton steps with backtracking line search."""
    if not constraints:
        return np.zeros(0)
    targets, slacks, multipliers = np.array(constraints, np.float64).T
    ridge = slacks * targets
    step, best_dual = np.zeros(len(targets)), math.inf
    for _ in range(MAX_EVALUATIONS):
        trial = multipliers + step
        moments = compute_moments(trial)
        dual = moments.value - targets @ trial + ridge @ trial**2 / 2
        gradient = moments.tokens - targets + ridge * trial
        if np.all(np.abs(gradient) <= TOLERANCE * targets):
            return trial
        if dual > best_dual + 1e-12 * targets.sum():
            step /= 2
            continue
        multipliers, best_dual = trial, dual
        diagonal = ridge + _DAMPING * np.abs(gradient) + 1e-12 * targets
        step = -np.linalg.solve(moments.curvature + np.diag(diagonal), gradient)
    raise ValueError("No rates meet the token constraints")


def _aggregate_moments(
    cells_df: DataFrame, group_names: Sequence[str], max_rate: float
) -> Moments:
    excess = greatest(col("tilt") - math.log(max_rate), lit(0.0))
    sampled_tokens = col("tokens") * exp(col("tilt") - excess)
    memberships_df = cells_df.filter(col("tilt").isNotNull()).withColumn(
        "group", explode("groups")
    )
    moments_df = (
        memberships_df.withColumn("other", explode("groups"))
        .groupBy("group", "other")
        .agg(
            F.sum(sampled_tokens * (1 + excess) / size("groups")).alias("value"),
            F.sum(sampled_tokens).alias("tokens"),
            F.sum(when(excess == 0, sampled_tokens).otherwise(0.0)).alias("curvature"),
        )
    )
    group_index = {name: index for index, name in enumerate(group_names)}
    value = 0.0
    tokens = np.zeros(len(group_names))
    hessian = np.zeros((len(group_names), len(group_names)))
    for row in moments_df.collect():
        hessian[group_index[row.group], group_index[row.other]] = row.curvature
        if row.group == row.other:
            value += row.value
            tokens[group_index[row.group]] = row.tokens
    return Moments(value, tokens, hessian)

"""Adjusted odds ratios of injury by safety equipment use, role, age and sex."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from crashlake.datasets import INJURED, NOT_INJURED, PEOPLE, VULNERABLE_ROLES, read_raw
from crashlake.functions.parsing import as_number
from crashlake.session import create_small_dataframe

INTERCEPT = "intercept"
RIDGE_PENALTY = 0.00005

_RESULT_SCHEMA = "term string, person_count bigint, odds_ratio double"
_MAX_NEWTON_STEPS = 200


def term_conditions() -> dict[str, Column]:
    """Return the boolean indicator expression for each regression term."""
    return {
        INTERCEPT: lit(True),
        "unprotected": col("safety_equipment") == "NOT USED",
        "vulnerable": col("person_type").isin(*VULNERABLE_ROLES),
        "passenger": col("person_type") == "PASSENGER",
        "senior": as_number("age").between(65, 110),
        "male": col("sex") == "M",
    }


def compute_odds_ratios(people: DataFrame) -> DataFrame:
    """Return one odds ratio per term, or an empty DataFrame unless both injured and uninjured people are present.

    Five binary terms and a binary outcome give at most 64 groups, whose counts are sufficient statistics for the
    likelihood. A single aggregation therefore replaces a full table scan per solver iteration.
    """
    terms = term_conditions()
    outcome = col("injury_classification")
    flags = [
        coalesce(condition, lit(False)).alias(name) for name, condition in terms.items()
    ]
    group_counts = (
        people.filter(outcome.isin(NOT_INJURED, *INJURED))
        .groupBy(*flags, outcome != NOT_INJURED)
        .count()
    )

    table = np.array(sorted(group_counts.collect()), dtype=np.int64).reshape(
        -1, len(terms) + 2
    )
    design = table[:, :-2]
    injured = table[:, -2]
    counts = table[:, -1]
    if len(set(injured)) < 2:
        return create_small_dataframe(people.sparkSession, [], _RESULT_SCHEMA)
    penalties = np.array(
        [0.0 if name == INTERCEPT else RIDGE_PENALTY for name in terms]
    )
    odds_ratios = np.exp(
        fit_logistic(design, injured, counts / counts.sum(), penalties)
    )
    rows = zip(terms, (counts @ design).tolist(), odds_ratios.tolist(), strict=True)
    return create_small_dataframe(people.sparkSession, rows, _RESULT_SCHEMA)


def fit_logistic(
    design: np.ndarray, outcomes: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the weighted log loss plus ``penalties @ coefficients ** 2`` by damped Newton steps."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probabilities - outcomes))
            + 2 * penalties * coefficients
        )
        hessian = design.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design + np.diag(2 * penalties)
        step = np.linalg.solve(hessian, gradient)
        # Limiting each change in log-odds to 1 guarantees that the step reduces the loss.
        max_logit_change = np.abs(design @ step).max()
        coefficients -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-11:
            break
    return coefficients


def injury_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how missing safety equipment, role, age and sex each change a person's odds of injury."""
    return compute_odds_ratios(read_raw(spark, data_dir, PEOPLE))

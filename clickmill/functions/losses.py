"""Row-level expressions for evaluation metrics."""

from __future__ import annotations

from clickmill.functions.sql import literal

# Epsilon for clipping probabilities away from 0 and 1 before taking the logarithm.
PROBABILITY_MARGIN = 1e-7


def is_binary(label: str) -> str:
    """Check whether a label is 0 or 1; the result is never null."""
    return f"coalesce({label} IN (0, 1), false)"


def is_probability(score: str) -> str:
    """Check whether a score is in [0, 1]; false for null and NaN."""
    return f"coalesce({score} >= 0 AND {score} <= 1, false)"


def row_loss(label: str, score: str) -> str:
    """Compute the cross-entropy of a clipped probability; soft labels in [0, 1] are supported."""
    low = literal(PROBABILITY_MARGIN)
    high = literal(1 - PROBABILITY_MARGIN)
    clipped = f"least(greatest({score}, {low}), {high})"
    return f"-({label} * ln({clipped}) + (1 - {label}) * ln(1 - {clipped}))"


def class_weight(label: str, weights: tuple[float, float]) -> str:
    """Return the class weight for label 0 or 1, or null for any other label."""
    negative_weight, positive_weight = (literal(float(weight)) for weight in weights)
    return (
        f"CASE {label} WHEN 0 THEN {negative_weight} WHEN 1 THEN {positive_weight} END"
    )


def threshold_band(score: str, num_thresholds: int | str) -> str:
    """Count the interior thresholds ``i / (num_thresholds - 1)`` strictly below a probability.

    The score is compared directly with its nearest threshold to avoid rounding errors.
    """
    num_intervals = f"double({num_thresholds} - 1)"
    nearest = f"rint({score} * {num_intervals})"
    bin_index = f"if({score} > {nearest} / {num_intervals}, {nearest}, {nearest} - 1)"
    return f"int(greatest({bin_index}, 0))"

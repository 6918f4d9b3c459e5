"""Stateless feature transforms."""

from __future__ import annotations

from clickmill.functions.sql import literal
from clickmill.spec import MISSING_TOKEN


def fill_missing_token(value: str, missing_token: str = MISSING_TOKEN) -> str:
    """Cast a categorical value to string, replacing null with ``missing_token``."""
    return f"coalesce(string({value}), {literal(missing_token)})"


def nan_as_null(value: str) -> str:
    """Replace NaN with null in a value of any numeric type."""
    return f"if(isnan({value}), NULL, {value})"


def hashed_slot(field_name: str, value: str, num_buckets: int) -> str:
    """Hash a field name and value to a bucket in ``[0, num_buckets)``; nulls get a bucket too."""
    return f"int(pmod(xxhash64({literal(field_name)}, {value}), {num_buckets}))"


def log_square_token(count: str, field_number: int) -> str:
    """Discretize a count into a log-squared token such as ``I2-``, ``I2-SP1`` or ``I2-21``."""
    int_count = f"try_cast({count} AS bigint)"
    bucket = (
        f"CASE WHEN {int_count} > 2 THEN string(floor(pow(ln({int_count}), 2)))"
        f" WHEN {int_count} <= 2 THEN concat('SP', {int_count}) ELSE '' END"
    )
    return f"concat('I{field_number}-', {bucket})"


def signed_log(value: str) -> str:
    """Compute ``sign(x) * ln(1 + |x|)`` to compress long-tailed counts."""
    return f"(signum({value}) * log1p(abs(double({value}))))"


def equal_width_bin(
    value: str, low: float | None, high: float | None, num_bins: int
) -> str:
    """Assign a value to an equal-width bin between ``low`` and ``high``; exact for integers.

    The maximum falls into the last bin, and a constant field into bin 0.
    """
    if low == high:
        return f"if({value} IS NULL, NULL, 0)"
    if isinstance(low, int):
        exact_type = "bigint" if (high - low) * num_bins < 2**63 else "decimal(20, 0)"
        offset = f"(cast({value} AS {exact_type}) - {literal(low)})"
        bin_index = f"{offset} * {num_bins} div {literal(high - low)}"
    else:
        bin_index = (
            f"floor(({value} - {literal(low)}) * {num_bins} / {literal(high - low)})"
        )
    return f"if({value} IS NULL, NULL, least(int({bin_index}), {num_bins - 1}))"

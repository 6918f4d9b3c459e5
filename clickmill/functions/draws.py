"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand()``, results do not depend on storage layout, partitioning or task retries.
"""

from __future__ import annotations

from clickmill.functions.sql import literal, quote_all

DEFAULT_SEED = 1024


def random_bits(salt: str, seed: int, *key_cols: str) -> str:
    """Return 64 pseudorandom bits per key; different salts give independent values."""
    return f"xxhash64({literal(salt)}, bigint({seed}), {quote_all(key_cols)})"


def uniform(salt: str, seed: int, *key_cols: str) -> str:
    """Return a uniformly distributed value in [0, 1) per key."""
    return f"(shiftrightunsigned({random_bits(salt, seed, *key_cols)}, 11) / {literal(2.0**53)})"

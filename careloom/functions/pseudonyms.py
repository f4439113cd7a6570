"""Deterministic hashes and pseudonyms derived from a secret and an id, consistent across tables."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    shiftleft,
    shiftright,
    substring,
)

_HALF_BITS = 31
_HALF_MASK = (1 << _HALF_BITS) - 1
_FEISTEL_ROUNDS = 4
_HEX_DIGITS = 15
_HALF_HEX_DIGITS = 8


def keyed_hash(value: Column, secret: str, purpose: str) -> Column:
    """Return a SHA-256 hash of ``value``, keyed by secret and purpose and truncated to 60 bits."""
    return _truncated_keyed_hash(value, secret, purpose, _HEX_DIGITS)


def pseudonymise_id(identifier: Column | str, secret: str, purpose: str) -> Column:
    """Map an id below 2 ** 62 to a pseudonym in the same range, preserving nulls.

    Uses a Feistel network, which is a permutation, so pseudonyms never collide at any table size.
    The rounds are unrolled because ``F.aggregate`` would disable whole-stage code generation.
    """
    id_col = col(identifier) if isinstance(identifier, str) else identifier
    high = shiftright(id_col, _HALF_BITS)
    low = id_col.bitwiseAND(_HALF_MASK)
    for i in range(_FEISTEL_ROUNDS):
        round_hash = _truncated_keyed_hash(
            low * _FEISTEL_ROUNDS + i, secret, purpose, _HALF_HEX_DIGITS
        )
        high, low = low, high.bitwiseXOR(round_hash.bitwiseAND(_HALF_MASK))
    return shiftleft(high, _HALF_BITS) + low


def _truncated_keyed_hash(
    value: Column, secret: str, purpose: str, n_digits: int
) -> Column:
    """Return the last ``n_digits`` hexadecimal digits of :func:`keyed_hash` as a long."""
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).hexdigest()[:32]
    digest = sha2(concat(lit(key), value.cast("string")), 256)
    return conv(substring(digest, _HEX_DIGITS - n_digits + 1, n_digits), 16, 10).cast(
        "long"
    )

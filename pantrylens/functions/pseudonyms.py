"""Keyed pseudonymization of ids with HMAC-SHA-256 (RFC 2104), using Spark built-in functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName, as_column

_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C

# Matches the padded key as it appears in query plan output.
KEY_REDACTION_PATTERN = f"[0-9A-F]{{{2 * _BLOCK_BYTES}}}"


def pseudonym(value: ColumnOrName, namespace: str, secret: str) -> Column:
    """Return the hex HMAC of ``<namespace>:<value>``, or null for null input. Brute-forcing ids requires the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    message = F.concat(F.lit(f"{namespace}:"), as_column(value).cast("string")).cast(
        "binary"
    )
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )

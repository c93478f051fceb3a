"""HMAC-based pseudonyms that resist dictionary attacks on email addresses as long as the key is secret."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# The block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C
_HEX_DIGITS = 32


def pseudonymise(text: Column, secret: bytes) -> Column:
    """Return the first 128 bits of the text's HMAC-SHA256 as hex, or null for null input.

    The secret can be recovered from the query plan, so the job's event log is as sensitive as the secret itself.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")

    def keyed_hash(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    return F.substring(
        keyed_hash(_OUTER_PAD, F.unhex(keyed_hash(_INNER_PAD, text.cast("binary")))),
        1,
        _HEX_DIGITS,
    )

"""Deterministic identifiers that stay stable when a task is recomputed."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.parsing import quoted

_SHA256_BLOCK_BYTES = 64
_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16


def compact_id(column: str) -> Column:
    """Encode a source ID as a collision-free binary join key.

    A 36-character UUID compresses poorly in a shuffle, so lowercase UUIDs are packed into 16 bytes.
    Other strings are cast to binary, with one byte appended if they are 16 bytes or longer so that
    they never collide with a packed UUID.
    """
    source_id = F.col(column).cast("string")
    return (
        F.when(
            source_id.rlike(_UUID_PATTERN), F.unhex(F.replace(source_id, F.lit("-")))
        )
        .when(F.octet_length(source_id) < _UUID_BYTES, source_id.cast("binary"))
        .otherwise(F.concat(source_id, F.lit(".")).cast("binary"))
    )


def md5_digest(value: Column) -> Column:
    """Return the hex MD5 digest of ``value`` as binary, which is cheaper to slice than a string."""
    return F.md5(value).cast("binary")


def digest_to_uuid(digest_col: str) -> Column:
    """Format an `md5_digest` column as a lowercase version 3 UUID."""
    groups = [("", 1, 8), ("-", 9, 4), ("-3", 14, 3), ("-8", 18, 3), ("-", 21, 12)]
    exprs = [
        f"binary('{prefix}'), substr({quoted(digest_col)}, {pos}, {length})"
        for prefix, pos, length in groups
    ]
    return F.expr(f"string(concat({', '.join(exprs)}))")


def hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA256 (RFC 2104)."""
    if len(secret) > _SHA256_BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    key = secret.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in key), bytes(byte ^ 0x5C for byte in key)


def hmac_sha256(message: Column, inner_pad: Column, outer_pad: Column) -> Column:
    """Return the hex HMAC-SHA256 of ``message``, using the padded keys from `hmac_pads`."""
    inner_digest = F.unhex(F.sha2(F.concat(inner_pad, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner_digest), 256)

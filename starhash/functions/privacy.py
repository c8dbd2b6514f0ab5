"""Keyed pseudonymization of subscriber numbers.

The phone number space is small enough to brute-force a plain hash, so pseudonyms are
HMAC-SHA256 digests (RFC 2104) computed with a secret key.
"""

from __future__ import annotations

import hashlib
import hmac
import os
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HASH_KEY_ENV_VAR = "STARHASH_HASH_KEY"
_BLOCK_BYTES = 64
_AS_BYTES, _AS_TEXT = b"b", b"t"


class MissingHashKey(ValueError):
    """Raised when a job that processes subscriber data is started without a hash key."""


@dataclass(frozen=True)
class HashKey:
    """The pseudonymization secret. It must be non-empty and is excluded from ``repr``."""

    secret: str = field(repr=False)

    def __post_init__(self) -> None:
        if not self.secret:
            raise MissingHashKey(
                f"No hash key: pass one, or set the variable {HASH_KEY_ENV_VAR}."
            )

    @classmethod
    def from_environment(cls) -> HashKey:
        return cls(os.environ.get(HASH_KEY_ENV_VAR, ""))

    def pads(self) -> tuple[bytes, bytes]:
        """Return the inner and outer padded HMAC keys."""
        key = self.secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        block = key.ljust(_BLOCK_BYTES, b"\0")
        return bytes(byte ^ 0x36 for byte in block), bytes(
            byte ^ 0x5C for byte in block
        )

    def fingerprint(self) -> str:
        """Return a short key identifier that is as safe to store as a pseudonym."""
        return hmac.new(self.secret.encode(), b"fingerprint", "sha256").hexdigest()[:16]


def pseudonym(spark: SparkSession, number: Column, key: HashKey) -> Column:
    """Return the lowercase hex HMAC of a subscriber number; an empty string stays empty.

    The key is passed through a scalar subquery, because a literal would expose it in every query
    plan and therefore in the event log.
    """
    key_blocks = spark.createDataFrame(
        pa.table({"key_blocks": [list(key.pads())]})
    ).scalar()
    inner_digest = F.unhex(F.sha2(F.concat(key_blocks[0], number.cast("binary")), 256))
    return F.when(number == "", number).otherwise(
        F.sha2(F.concat(key_blocks[1], inner_digest), 256)
    )


def pack_subscriber(subscriber: Column) -> Column:
    """Encode a subscriber as binary for shuffles: pseudonyms halve in size, other text is kept."""
    raw_bytes = F.unhex(subscriber)
    is_hex = F.lower(F.hex(raw_bytes)) == subscriber
    tagged_text = F.concat(F.lit(_AS_TEXT), subscriber.cast("binary"))
    return F.when(is_hex, F.concat(F.lit(_AS_BYTES), raw_bytes)).otherwise(tagged_text)


def unpack_subscriber(subscriber: Column) -> Column:
    """Decode the output of ``pack_subscriber`` back to the original string."""
    payload = F.substr(subscriber, F.lit(2))
    is_hex = F.substring(subscriber, 1, 1) == F.lit(_AS_BYTES)
    return F.when(is_hex, F.lower(F.hex(payload))).otherwise(payload.cast("string"))

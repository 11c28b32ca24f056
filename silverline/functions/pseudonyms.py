"""Keyed pseudonyms: tokens that stand for a value and can't be computed without the secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def hmac_pads(spark: SparkSession, secret: bytes) -> DataFrame:
    """One row with the two padded keys of HMAC-SHA256 (RFC 2104).

    They enter a query as a scalar subquery, so neither query plans nor event
    logs show them, as they would show literals.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    pads = [bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    return spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")


def token(value: Column, purpose: str, pads: DataFrame) -> Column:
    """HMAC-SHA256 of ``purpose``, a zero byte and the value's text, in hexadecimal; NULL stays NULL.

    Values of different purposes never share a token, so columns can't be matched with each other.
    """
    inner, outer = (pads.select(name).scalar() for name in pads.columns)
    message = F.concat(F.lit(f"{purpose}\0").cast("binary"), value.cast("string").cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

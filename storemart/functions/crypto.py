"""Column encryption with Spark's built-in AES functions.

Values are encrypted as their UTF-8 bytes with AES-GCM (authenticated, a
fresh random initialisation vector per value) and stored as base64 text.
Decryption with a wrong key or of an altered ciphertext yields NULL.

A key never becomes part of a plan, since Spark shows and logs plans: it
travels as the data of a one-row frame, which the expressions look up when
they run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 32
ROUNDS = 1000


def derive_key(passphrase: str, salt: str, rounds: int = ROUNDS) -> bytes:
    """The 256-bit key that PBKDF2 with HMAC-SHA1 makes of a passphrase and a salt, both as UTF-8."""
    return hashlib.pbkdf2_hmac("sha1", passphrase.encode("utf-8"), salt.encode("utf-8"), rounds, KEY_BYTES)


def key_column(spark: SparkSession, key: bytes) -> Column:
    """The key for :func:`encrypt` and :func:`decrypt`."""
    if len(key) != KEY_BYTES:
        raise ValueError(f"expected a {KEY_BYTES * 8}-bit key, got {len(key) * 8} bits")
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt(value: Column, key: Column) -> Column:
    """base64(AES-GCM(utf8(value))); NULL stays NULL."""
    return F.base64(F.aes_encrypt(F.encode(value, "UTF-8"), key, F.lit("GCM"), F.lit("DEFAULT")))


def decrypt(token: Column, key: Column) -> Column:
    """The plaintext of a token from :func:`encrypt`; NULL for a wrong key or a damaged token."""
    plain = F.try_aes_decrypt(F.try_to_binary(token, F.lit("base64")), key, F.lit("GCM"), F.lit("DEFAULT"))
    return F.decode(plain, "UTF-8")

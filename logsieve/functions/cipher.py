"""The legacy column cipher: AES-128-CBC, zero padding, Base64.

Stored secrets use a fixed key and IV; the plaintext's UTF-8 bytes are padded
with 0x00 up to a multiple of 16 (aligned input gains no block), encrypted
in CBC mode without storing the IV, and written as one-line Base64.
Decryption strips the zero padding together with any edge whitespace.

Spark's AES functions only offer CBC with PKCS padding and prepend the IV.
Both directions are built from them:

* encrypt: zero-pad, encrypt with PKCS, keep only the ciphertext of the
  padded bytes (drop the IV prefix and the extra PKCS block);
* decrypt: rebuild the PKCS block that the stored text lacks (the CBC
  encryption of an empty input chained on the last cipher block), append
  it, and decrypt with PKCS so that only the rebuilt block is removed.

A fixed IV shows which fields hold equal values, and CBC does not detect a
wrong key or tampering: this is a compatibility format, not a secure one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsieve.functions.text import control_trim

_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _key_bytes(secret: str, what: str) -> Column:
    raw = secret.encode("utf-8")
    if len(raw) != 16:
        raise ValueError(f"{what} must be 16 bytes, got {len(raw)}")
    return F.lit(bytearray(raw))


def _zero_pad(data: Column) -> Column:
    missing = F.pmod(-F.octet_length(data), F.lit(16))
    return F.concat(data, F.unhex(F.repeat(F.lit("00"), missing)))


def encrypt_column(plaintext: Column, key: str, iv: str) -> Column:
    """Base64 ciphertext of a text column; null stays null, '' stays ''."""
    return _sealed(_zero_pad(F.encode(plaintext, "UTF-8")), key, iv)


def _sealed(padded: Column, key: str, iv: str) -> Column:
    """Base64 ciphertext of bytes whose length is a multiple of 16."""
    k, v = _key_bytes(key, "key"), _key_bytes(iv, "iv")
    sealed = F.aes_encrypt(padded, k, F.lit("CBC"), F.lit("PKCS"), v)
    body = F.substring(sealed, 17, F.octet_length(padded))
    # Spark's base64 may wrap long output; the stored format is one line.
    return F.regexp_replace(F.base64(body), r"[\r\n]", "")


def normalise_stored(stored: Column) -> Column:
    """Stored Base64 without line breaks and edge characters up to U+0020."""
    return control_trim(F.regexp_replace(stored, r"[\r\n]", ""))


def _opened(text: Column, key: str, iv: str) -> Column:
    """Decrypted bytes of clean Base64, padding kept; null when it is empty or no ciphertext."""
    k, v = _key_bytes(key, "key"), _key_bytes(iv, "iv")
    body = F.when(text.rlike(_BASE64), F.unbase64(text))
    body = F.when((F.octet_length(body) > 0) & (F.pmod(F.octet_length(body), F.lit(16)) == 0), body)
    last_block = F.substring(body, F.octet_length(body) - 15, 16)
    pkcs_block = F.substring(
        F.aes_encrypt(F.lit(bytearray()), k, F.lit("CBC"), F.lit("PKCS"), last_block), 17, 16)
    return F.try_aes_decrypt(F.concat(v, body, pkcs_block), k, F.lit("CBC"), F.lit("PKCS"))


def decrypt_column(stored: Column, key: str, iv: str) -> Column:
    """Plaintext of a stored ciphertext, or null when it cannot be decrypted."""
    text = normalise_stored(stored)
    plain = control_trim(F.try_validate_utf8(_opened(text, key, iv).cast("string")))
    return (F.when(stored.isNull(), F.lit(None).cast("string"))
            .when(text == "", F.lit(""))
            .otherwise(plain))


def rotate_column(stored: Column, key: str, iv: str, new_key: str, new_iv: str) -> Column:
    """The same bytes, padding included, under a new key; '' stays '', unreadable values become null."""
    text = normalise_stored(stored)
    return F.when(text == "", F.lit("")).otherwise(_sealed(_opened(text, key, iv), new_key, new_iv))

"""Bytes of score messages: keys are 8-byte big-endian ids, values 8-byte
big-endian IEEE-754 doubles or UTF-8 text. Everything runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def long_to_bytes(c: Column) -> Column:
    """A 64-bit integer as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """8 big-endian bytes as a signed 64-bit integer; null for any other length."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def double_to_bytes(c: Column) -> Column:
    """A double as its 8 raw IEEE-754 bytes, big-endian; null stays null."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), c.cast("double"))
    return F.when(c.isNotNull(), F.unhex(F.lpad(F.hex(bits.cast("bigint")), 16, "0")))


def swap_bytes(b: Column) -> Column:
    """The bytes of an 8-byte value in reverse order (little- to big-endian)."""
    h = F.hex(b)
    return F.when(F.octet_length(b) == 8,
                  F.unhex(F.concat(*[F.substring(h, 2 * i + 1, 2) for i in range(7, -1, -1)])))


def double_bits(b: Column, byte_order: str = "big") -> Column:
    """The 64 bits of an 8-byte IEEE-754 value as a signed long (null otherwise)."""
    if byte_order not in ("big", "little"):
        raise ValueError("byte_order must be 'big' or 'little'")
    return bytes_to_long(swap_bytes(b) if byte_order == "little" else b)


def double_from_bits(bits: Column) -> Column:
    """The double whose IEEE-754 bits are ``bits`` (NaN and infinities kept).

    Sign, exponent and mantissa are taken apart with integer arithmetic and
    reassembled with exact power-of-two scaling, so the result is bit-exact.
    Give ``bits`` as a column computed in an earlier projection, so the byte
    decoding runs once rather than once per branch.
    """
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = bits.bitwiseAND(F.lit(0xFFFFFFFFFFFFF)).cast("double")
    return (F.when(bits.isNull(), F.lit(None).cast("double"))
            .when(exponent == 0x7FF,
                  F.when(mantissa == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
            .when(exponent == 0, sign * mantissa * F.pow(F.lit(2.0), F.lit(-1074.0)))
            .otherwise(sign * (F.lit(1.0) + mantissa / F.lit(_TWO_52))
                       * F.pow(F.lit(2.0), exponent.cast("double") - F.lit(1023.0))))


def bytes_to_double(b: Column, byte_order: str = "big") -> Column:
    """8 IEEE-754 bytes as a double; ``byte_order`` is ``"big"`` (the published
    wire format) or ``"little"``."""
    return double_from_bits(double_bits(b, byte_order))


def text_to_bytes(c: Column) -> Column:
    """Text as UTF-8 bytes; null stays null."""
    return F.encode(c, "UTF-8")


def bytes_to_text(b: Column) -> Column:
    """UTF-8 bytes as text, unchanged; null unless the bytes are valid UTF-8."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def is_utf8(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))

"""IPv4 column helpers.

Spark has no IP or CIDR functions, so addresses are handled as unsigned 32-bit
values held in ``LongType`` columns. Everything here is a native column
expression: it stays inside whole-stage code generation and never calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 without leading zeros (a lone 0 is allowed), ASCII digits only.
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
STRICT_HOST = rf"^{OCTET}(\.{OCTET}){{3}}$"

# Four runs of one to three ASCII digits joined by dots, with no range check.
QUAD = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
# A slash and a one- or two-digit prefix length, as the range-list feeds write it.
LEN = r"/[0-9]{1,2}"

ALL_ONES = 0xFFFFFFFF


def is_strict_host(col: Column) -> Column:
    """True when the text is exactly a canonical dotted-quad IPv4 address."""
    return F.coalesce(col.rlike(STRICT_HOST), F.lit(False))


def quad_to_long(col: Column) -> Column:
    """Numeric value of a dotted quad (NULL unless it is a strict host)."""
    # Plain octet arithmetic rather than a lambda over the array: higher-order
    # functions fall out of whole-stage code generation, and this runs on
    # every traffic record. The sum stands outside any condition, so the text is split once
    # and not again for each octet.
    parts = F.split(col, r"\.")
    value = F.when(is_strict_host(col), F.lit(0).cast("bigint"))
    for i, weight in enumerate((1 << 24, 1 << 16, 1 << 8, 1)):
        value = value + F.get(parts, i).try_cast("int").cast("bigint") * F.lit(weight).cast("bigint")
    return value


def _folded_quad_to_long(col: Column) -> Column:
    """``quad_to_long`` as one small folded expression.

    Used where the parsed value is referenced many times inside one
    expression (mask parsing), so that the generated code stays small.
    """
    parts = F.split(col, r"\.")
    value = F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, x: acc * 256 + x.cast("bigint"))
    return F.when(is_strict_host(col), value)


def long_to_quad(col: Column) -> Column:
    """Dotted-quad text of an unsigned 32-bit value."""
    return F.concat_ws(
        ".",
        *[(F.shiftright(col, s) % 256).cast("string") for s in (24, 16, 8, 0)],
    )


def prefix_mask(prefix_len: Column) -> Column:
    """Network mask of a prefix length, as a long (0 for /0)."""
    return F.call_function("shiftleft", F.lit(ALL_ONES).cast("bigint"), 32 - prefix_len) % F.lit(
        1 << 32
    )


def block_size(prefix_len: Column) -> Column:
    """Number of addresses in a block of the given prefix length."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), 32 - prefix_len)


def network_of(addr: Column, prefix_len: Column) -> Column:
    """First address of the aligned block of ``prefix_len`` that holds ``addr``."""
    return addr - (addr % block_size(prefix_len))


def netmask_prefix(mask: Column) -> Column:
    """Prefix length when ``mask`` is a netmask (ones then zeros), else NULL."""
    inverted = F.lit(ALL_ONES).cast("bigint") - mask
    return F.when(inverted.bitwiseAND(inverted + 1) == 0, F.bit_count(mask).cast("int"))


def hostmask_prefix(mask: Column) -> Column:
    """Prefix length when ``mask`` is a hostmask (zeros then ones), else NULL."""
    return F.when(mask.bitwiseAND(mask + 1) == 0, (32 - F.bit_count(mask)).cast("int"))


def mask_text_prefix(mask_text: Column) -> Column:
    """Prefix length of the text after the slash of ``address/mask``.

    Accepted, in order: ASCII digits worth 0 to 32 (leading zeros allowed), a
    strict dotted quad that is a netmask, one that is a hostmask. An all-zero
    quad reads as the netmask /0 because netmasks are tried first.
    """
    digits = F.regexp_extract(mask_text, r"^0*([0-9]{1,2})$", 1)
    as_length = F.when(
        mask_text.rlike(r"^[0-9]+$") & (digits != "") & (digits.cast("int") <= 32),
        digits.cast("int"),
    ).when(mask_text.rlike(r"^0+$"), F.lit(0))
    mask = _folded_quad_to_long(mask_text)
    return F.coalesce(as_length, netmask_prefix(mask), hostmask_prefix(mask))


def range_prefix(lo: Column, hi: Column) -> Column:
    """Prefix length of an aligned block given by its first and last address."""
    return (32 - F.bit_count(hi - lo)).cast("int")

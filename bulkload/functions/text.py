"""Column expressions for the text rules of the loads; all run inside the JVM."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Permission words and the bit each one sets in a grant's mask.
PERMISSION_BITS = (("CREATE", 1), ("READ", 2), ("UPDATE", 4), ("DELETE", 8))

# The one accessor_type label the store's enum is known to hold.
ACCESSOR_TYPES = ("USER",)

# Characters of the Unicode White_Space property outside ASCII (NEL, NBSP, Ogham
# space mark, the U+2000 to U+200A spaces, line and paragraph separators, narrow
# NBSP, medium mathematical space, ideographic space).
NON_ASCII_SPACE_CLASS = "\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# All of White_Space: the ASCII controls tab to CR, the space, and the above.
UNICODE_SPACE_CLASS = "\t\n\u000b\u000c\r " + NON_ASCII_SPACE_CLASS

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 from both ends; tabs, NBSP and other characters stay."""
    return F.btrim(c, F.lit(" "))


def has_token(c: Column, token: str) -> Column:
    """Case-sensitive substring test, NULL for a NULL text."""
    return c.contains(token)


def permission_mask(c: Column, bits=PERMISSION_BITS) -> Column:
    """Sum of the bits whose word occurs in the text; each word counts once, NULL gives 0."""
    terms = [F.when(has_token(c, word), F.lit(bit)).otherwise(F.lit(0)) for word, bit in bits]
    return reduce(lambda a, b: a + b, terms).cast("int")


def is_int32_text(c: Column) -> Column:
    """True for an optionally signed decimal integer in 32-bit range, padded by white space.

    NULL for a NULL text; ``'7.0'``, ``'abc'`` and ``''`` give false.
    """
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(_int32_value(c).isNotNull(), F.lit(False))
    )


def _int32_value(c: Column) -> Column:
    shape = r"^\s*([+-]?)0*([0-9]+)\s*\z"
    sign = F.regexp_extract(c, shape, 1)
    digits = F.regexp_extract(c, shape, 2)
    value = F.concat(sign, digits).try_cast("bigint")
    return F.when(
        c.rlike(shape) & (F.length(digits) <= 10) & value.between(INT32_MIN, INT32_MAX),
        value.cast("int"),
    )


def parse_int32(c: Column) -> Column:
    """The integer value of a text accepted by :func:`is_int32_text`, else NULL."""
    return _int32_value(c)


def is_label(c: Column, labels=ACCESSOR_TYPES) -> Column:
    """True when the enum value is NULL or exactly one of ``labels`` (case and spaces count)."""
    return c.isNull() | c.isin(*labels)


_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def pack_id(c: Column) -> Column:
    """A text as bytes that are equal exactly when the texts are; ids written in hex or decimal digits take half the room.

    The first byte tells how the text was packed: a UUID, an even number of digits, or any other text as it is.
    """
    digits = c.rlike("^[0-9a-f]+\\z") & (F.length(c) % 2 == 0)
    return (
        F.when(c.rlike(_UUID), F.concat(F.lit(b"u"), F.unhex(F.replace(c, F.lit("-"), F.lit("")))))
        .when(digits, F.concat(F.lit(b"d"), F.unhex(c)))
        .otherwise(F.concat(F.lit(b"t"), c.cast("binary")))
    )


def unpack_id(c: Column) -> Column:
    """The text that :func:`pack_id` packed."""
    kind, rest = F.substring(c, 1, 1), F.substring(c, F.lit(2), F.length(c))
    digits = F.lower(F.hex(rest))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(kind == F.lit(b"u"), F.concat_ws("-", *parts)).when(kind == F.lit(b"d"), digits).otherwise(rest.cast("string"))


def describe_service(name: Column, suffix: str) -> Column:
    """``concat`` that skips a NULL argument, as the seed scripts' description does."""
    return F.concat_ws("", name, F.lit(suffix))


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing characters of the Unicode White_Space property."""
    cls = f"[{UNICODE_SPACE_CLASS}]"
    return F.regexp_replace(c, f"^{cls}+|{cls}+$", "")


def fold(c: Column) -> Column:
    """Key for near matches: Unicode white space stripped at both ends, case folded."""
    return F.lower(strip_unicode_space(c))


def is_padded(c: Column) -> Column:
    return c.startswith(" ") | c.endswith(" ")


def has_control(c: Column) -> Column:
    return c.rlike("[\\x00-\\x1f]")


def has_unicode_space(c: Column) -> Column:
    return c.rlike(f"[{NON_ASCII_SPACE_CLASS}]")


def is_blank(c: Column) -> Column:
    """Non-empty and made only of U+0020."""
    return (F.length(c) > 0) & c.rlike("^ +$")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def batch_date(src_file: Column) -> Column:
    """Batch date from a name ``<kind>-migration-DDMMYY-NNNNN.csv``, in the 2000s."""
    ddmmyy = F.regexp_extract(src_file, r"-migration-([0-9]{6})-", 1)
    return F.to_date(
        F.concat(F.lit("20"), F.substring(ddmmyy, 5, 2), F.substring(ddmmyy, 3, 2), F.substring(ddmmyy, 1, 2)),
        "yyyyMMdd",
    )

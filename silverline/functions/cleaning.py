"""Column expressions used to standardise customer values.

Every function maps NULL to NULL and stays inside Spark's built-in
expressions, so whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip outer U+0020 spaces only; tabs, newlines and no-break spaces stay."""
    return F.trim(_col(c))


def normalize_email(c: Column | str) -> Column:
    """Trim outer spaces, then lower-case. No validation."""
    return F.lower(F.trim(_col(c)))


def normalize_phone(c: Column | str) -> Column:
    """Keep only ASCII digits and '+'; the result may be ''."""
    return F.regexp_replace(_col(c), "[^0-9+]", "")


def cast_key(c: Column | str, name: str = "customer_id") -> Column:
    """Narrow a 64-bit key to a 32-bit integer; a key outside the range fails.

    The range check does not depend on the session's ANSI setting.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | c.between(INT32_MIN, INT32_MAX), c.cast("int"))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit(f"CAST_OVERFLOW: {name} "),
                    c.cast("string"),
                    F.lit(" is outside the 32-bit integer range"),
                )
            )
        )
        .cast("int")
    )


def coerce_timestamp(c: Column | str) -> Column:
    """Timestamp without zone; already-typed input passes unchanged."""
    return F.to_timestamp_ntz(_col(c))


def fill_unknown(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def is_blank(c: Column | str) -> Column:
    """'' or only U+0020 spaces (other white space does not count)."""
    return F.trim(_col(c)) == F.lit("")


def ascii_digit_count(c: Column | str) -> Column:
    return F.length(F.regexp_replace(_col(c), "[^0-9]", ""))


def phone_shape(c: Column | str) -> Column:
    """ASCII digits become '9', other letters 'a'; everything else stays."""
    digits = F.regexp_replace(_col(c), "[0-9]", "9")
    return F.regexp_replace(digits, r"\p{L}", "a")


def email_shape_ok(c: Column | str) -> Column:
    """'Unknown', or exactly one '@' with text before it, no U+0020 anywhere,
    and a domain after it with a '.' that is neither its first nor its last
    character."""
    c = _col(c)
    at_signs = F.length(c) - F.length(F.replace(c, F.lit("@"), F.lit("")))
    local_part = F.substring_index(c, "@", 1)
    domain = F.substring_index(c, "@", -1)
    inner = F.substring(domain, 2, F.greatest(F.length(domain) - 2, F.lit(0)))
    shaped = (
        (at_signs == 1)
        & (F.length(local_part) >= 1)
        & (F.instr(c, " ") == 0)
        & (F.instr(inner, ".") > 0)
    )
    return (c == F.lit(UNKNOWN)) | shaped


def phone_shape_ok(c: Column | str) -> Column:
    """7 to 15 ASCII digits and at most one '+', only as the first character."""
    c = _col(c)
    plus_after_first = F.instr(F.substr(c, F.lit(2)), "+") > 0
    return ascii_digit_count(c).between(7, 15) & ~plus_after_first

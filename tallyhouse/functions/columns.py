"""Column expressions shared by the staging and mart jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part, so a missing key still gets a
# stable, non-null surrogate key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Characters stripped from both ends of text values: the ASCII space, the
# no-break space, the Ogham space mark, U+2000 to U+200A, the narrow no-break
# space, the medium mathematical space and the ideographic space.  Tabs and
# line breaks are deliberately kept.
OUTER_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Spark's lower() and upper() use full, context-sensitive case mapping, while
# the cleaning rules want the simple one-character mapping.  For lower case two
# characters differ; they are mapped before the case change.
LOWER_FIXUPS = ("\u0130\u03a3", "\u0069\u03c3")  # capital I with dot -> i, capital sigma -> small sigma
# For upper case, characters that would grow to several (such as the fi
# ligature) are set aside as private-use characters during the change and come
# back as their one-character capital, or as they were if they have none.
_GROWING = "".join(c for c in map(chr, range(0x80, 0xFFFF)) if len(c.upper()) > 1)
_SET_ASIDE = "".join(chr(0xF0000 + i) for i in range(len(_GROWING)))
_CAPITALS = "".join("\u1e9e" if c == "\u00df" else c.title() if len(c.title()) == 1 else c for c in _GROWING)

UPPER_FIXUPS = (_GROWING, _SET_ASIDE, _CAPITALS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the key parts as text, joined with ``-``.

    A NULL part is replaced by a fixed text so the key is never NULL.  Only
    integer and string parts are supported: they have one canonical text.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def trim_text(c) -> Column:
    """Strip outer spaces (see ``OUTER_SPACES``), keeping case and inner text."""
    return F.btrim(_col(c), F.lit(OUTER_SPACES))


def lower_trim(c) -> Column:
    """Trimmed, then lower-cased per character."""
    src, dst = LOWER_FIXUPS
    return F.lower(F.translate(trim_text(c), src, dst))


def upper_trim(c) -> Column:
    """Trimmed, then upper-cased per character."""
    return F.translate(F.upper(F.translate(trim_text(c), _GROWING, _SET_ASIDE)), _SET_ASIDE, _CAPITALS)


def to_cents(c) -> Column:
    """Round a double to cents as ``decimal(10,2)``.

    The value is multiplied by 100 in double arithmetic, rounded half away
    from zero to an integer and divided by 100.  Under ANSI mode a result of
    10^8 or more fails the query instead of wrapping.
    """
    return (F.round(_col(c) * F.lit(100.0), 0) / F.lit(100.0)).cast("decimal(10,2)")


def to_int(c) -> Column:
    """32-bit integer; under ANSI mode an out-of-range value fails the query."""
    return _col(c).cast("int")


def month_start(c) -> Column:
    """Midnight of the first day of the month of a wall-clock timestamp."""
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def year_start(c) -> Column:
    """Midnight of January 1st of the year of a wall-clock timestamp."""
    return F.trunc(_col(c).cast("date"), "year").cast("timestamp_ntz")


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def money_sum(c) -> Column:
    """Exact sum of a cents column, widened to ``decimal(38,2)``."""
    return F.sum(_col(c)).cast("decimal(38,2)")


def money_zero() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def customer_status(total_orders, completed_orders) -> Column:
    """First match wins: no orders, any completed order, otherwise inactive.

    ``total_orders`` must be the count *before* zero-filling, so that a
    customer without orders is told apart from one with only open orders.
    """
    total, completed = _col(total_orders), _col(completed_orders)
    return (
        F.when(total.isNull() | (total == 0), F.lit("never_ordered"))
        .when(completed > 0, F.lit("active"))
        .otherwise(F.lit("inactive"))
    )

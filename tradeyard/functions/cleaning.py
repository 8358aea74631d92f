"""Field cleaning as Spark Column expressions.

All conversions are lenient: a value that does not convert becomes null instead of failing the job,
whatever the session's ANSI setting.  Each parser accepts a value only when it matches an explicit
pattern and then uses ``try_cast``, so the result never depends on cast quirks of a Spark version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with an optional sign and nothing else.
_PLAIN_INT = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, then an optional point with digits.
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# A cancel date as the API writes it, yy.mm.dd.
_YY_MM_DD = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{2})\z"

# Characters that a cast skips around a number although they are no white space.
_CONTROL = r"[\x00-\x08\x0E-\x1F\x7F]"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs, U+3000 and inner spaces stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim U+0020 spaces, then turn the empty string into null."""
    return F.nullif(trim_spaces(c), F.lit(""))


def parse_int(c: Column | str) -> Column:
    """Read a 32-bit integer, ignoring surrounding ASCII white space; anything else is null.

    ``'05'`` gives 5, ``'-1'`` gives -1, while ``'3.7'``, ``'B1'`` and out-of-range values give null.
    ``try_cast`` accepts exactly an optional sign and digits with surrounding white space; the
    all-ASCII guard (character count equals byte count) keeps Unicode spaces such as U+3000 from
    being accepted as white space, and control characters are refused.
    """
    c = _col(c)
    return F.when((F.length(c) == F.octet_length(c)) & ~c.rlike(_CONTROL), c.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Read a decimal number (optional sign, digits, optional point and digits) as a double."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_amount(c: Column | str) -> Column:
    """Parse a price written with thousands commas, in units of 10,000 won, into an int.

    Outer spaces are trimmed, every comma is removed and the rest must be a signed 32-bit integer:
    ``'82,500'``, ``' 82500'`` and ``'8,2500'`` all give 82500, ``'2,147,483,648'`` gives null.
    """
    digits = F.replace(blank_to_null(c), F.lit(","), F.lit(""))
    return F.when(digits.rlike(_PLAIN_INT), digits.try_cast("int"))


def contract_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of three integer parts, or null when a part is null or the date is invalid.

    Evaluated through ``CASE WHEN``, so ``make_date`` only ever sees a date that exists and never
    raises under ANSI mode (2025-02-30, day 32 and month 13 give null).
    """
    y, m, d = _col(year), _col(month), _col(day)
    first = F.make_date(y, m, F.lit(1))
    valid = (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= F.dayofmonth(F.last_day(F.when(y.between(1, 9999) & m.between(1, 12), first))))
    )
    return F.when(valid, F.make_date(y, m, d))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ymd_key(d: Column | str) -> Column:
    """A date's month as a ``yyyyMM`` string."""
    d = _col(d)
    return F.format_string("%04d%02d", F.year(d), F.month(d))


def previous_month_key(ts: Column | str) -> Column:
    """The calendar month before a timestamp's UTC date, as ``yyyyMM``.

    This is the month a daily refresh reloads: its records can still change during the next month.
    """
    return ymd_key(F.add_months(utc_date(ts), -1))


def cancel_date(c: Column | str) -> Column:
    """Read a ``yy.mm.dd`` cancel date as ``20yy-mm-dd``; null if it is not such a date."""
    return short_date(c)


def short_date(c: Column | str) -> Column:
    """Read a ``yy.mm.dd`` date (cancel and registration dates) as ``20yy-mm-dd``, else null."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _YY_MM_DD, i).try_cast("int")

    return F.when(c.rlike(_YY_MM_DD), contract_date(part(1) + F.lit(2000), part(2), part(3)))


def is_cancelled(c: Column | str) -> Column:
    """True when the cancel-type flag, trimmed of spaces, is exactly ``'O'``."""
    return F.coalesce(trim_spaces(c) == F.lit("O"), F.lit(False))

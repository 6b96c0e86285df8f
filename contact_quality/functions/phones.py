"""Phone expressions: change day, phone text and the phone-number patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equal digits in a row that make a phone suspect.
RUN_LENGTH = 5


def digit_run_pattern(length: int = RUN_LENGTH) -> str:
    """``length`` or more equal ASCII digits in a row.

    There is one alternative per digit, so the leftmost run is matched whole.
    """
    return "(" + "|".join(f"{digit}{{{length},}}" for digit in range(10)) + ")"


DIGIT_RUN_PATTERN = digit_run_pattern()

# The ascending seven-digit runs that count as a sequence; a digit must follow.
SEQUENCE_RUNS = ("0123456", "1234567", "2345678", "3456789", "4567890")
SEQUENCE_PATTERN = "(" + "|".join(SEQUENCE_RUNS) + ")[0-9]"

# Length a well-formed phone has: area code plus local number.
PHONE_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def change_day(changed_at: Column | str) -> Column:
    """First ten characters of the change time: its day, compared as text.

    Timestamps are rendered as text first, so both text and timestamp
    columns work.
    """
    return F.substring(_col(changed_at).cast("string"), 1, 10)


def valid_day(day: Column | str) -> Column:
    """A change day as a date; NULL if there is no such date, or in the placeholder year 0001."""
    d = _col(day)
    return F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (d > "0001-12-31"), d.try_cast("date"))


def phone_text(prefix: Column | str, line: Column | str) -> Column:
    """Area code and local number with outer spaces removed, joined.

    Only U+0020 is trimmed; tabs and other characters are kept.  A NULL part
    makes the phone NULL; two blank parts give an empty phone.
    """
    return F.concat(F.trim(_col(prefix)), F.trim(_col(line)))


def has_digit_run(phone: Column | str, length: int = RUN_LENGTH) -> Column:
    """True when the phone holds ``length`` or more equal digits in a row."""
    return _col(phone).rlike(digit_run_pattern(length))


def digit_run(phone: Column | str) -> Column:
    """The leftmost run of five or more equal digits, '' when there is none."""
    return F.regexp_extract(_col(phone), DIGIT_RUN_PATTERN, 1)


def has_sequence(phone: Column | str) -> Column:
    """True when the phone holds an ascending seven-digit run followed by a digit."""
    return _col(phone).rlike(SEQUENCE_PATTERN)


def sequence_run(phone: Column | str) -> Column:
    """The leftmost ascending seven-digit run that a digit follows."""
    return F.regexp_extract(_col(phone), SEQUENCE_PATTERN, 1)


def has_bad_length(phone: Column | str, length: int = PHONE_LENGTH) -> Column:
    """True when a non-NULL phone does not have ``length`` characters."""
    p = _col(phone)
    return p.isNotNull() & (F.length(p) != F.lit(length))


def is_usable(phone: Column | str) -> Column:
    """True for ten ASCII digits without a digit run or a sequence; never NULL."""
    p = _col(phone)
    whole = p.rlike(rf"^[0-9]{{{PHONE_LENGTH}}}\z")
    return F.coalesce(whole & ~has_digit_run(p) & ~has_sequence(p), F.lit(False))

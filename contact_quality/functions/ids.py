"""Customer and person ids as 32-bit integers.

Feeds carry ids as text: plain digits, zero-padded digits, a ``.0`` suffix
left by spreadsheets, placeholders such as ``N/D`` and values that overflow
32 bits.  The job compares ids as integers, so ``'0001000123'`` and
``'1000123.0'`` both name customer 1000123.  A text is an integer only when
it is exactly a signed run of ASCII digits with an optional fractional part;
the fraction is dropped (never rounded), and anything else -- padding
included -- gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of an id that converts: signed digits, optional '.digits'.
# '\z' anchors at the very end, so a trailing line break does not match.
ID_PATTERN = r"^[+-]?[0-9]+([.][0-9]*)?\z"
_INTEGER_PART = r"^([+-]?[0-9]+)"


def id_to_int(text: Column | str) -> Column:
    """Read an id text as a 32-bit integer; NULL when it does not qualify."""
    c = F.col(text) if isinstance(text, str) else text
    c = c.cast("string")
    return F.when(
        c.rlike(ID_PATTERN),
        F.regexp_extract(c, _INTEGER_PART, 1).try_cast("int"),
    )

"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation and behave the same
with ANSI mode on or off.
"""
from contact_quality.functions.ids import ID_PATTERN, id_to_int
from contact_quality.functions.phones import (
    DIGIT_RUN_PATTERN,
    SEQUENCE_PATTERN,
    change_day,
    digit_run,
    has_digit_run,
    has_sequence,
    phone_text,
    sequence_run,
)

__all__ = [
    "DIGIT_RUN_PATTERN",
    "ID_PATTERN",
    "SEQUENCE_PATTERN",
    "change_day",
    "digit_run",
    "has_digit_run",
    "has_sequence",
    "id_to_int",
    "phone_text",
    "sequence_run",
]

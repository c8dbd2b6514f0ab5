"""Strict parsers for the string fields of a record. Invalid input becomes null."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhash.vocabulary import (
    CONSULTATION_EVENT,
    CONSULTATION_MESSAGE,
    FAILURE_EVENT,
    SUCCESS_EVENT,
    SUCCESS_MESSAGE,
    UNKNOWN_EVENT,
)

# Spark's casts also accept partial timestamps, 'NaN', '1f', etc., so validate the format first.
_DATE = r"(?!0000)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_TIME = rf"\A{_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# A non-integer can parse to an integral double through precision loss or underflow (e.g. 1e-400).
_NONZERO = r"\A[^1-9eE]*+[1-9]"
_HIGH_PRECISION = rf"{_NONZERO}[\d.]{{11}}[0.]*+[1-9]"
_MIN_INEXACT_LENGTH = len("1e-400")

_TYPE_BY_MESSAGE = {
    CONSULTATION_MESSAGE: CONSULTATION_EVENT,
    SUCCESS_MESSAGE: SUCCESS_EVENT,
    "": UNKNOWN_EVENT,
}
_EVENT_TYPES = [CONSULTATION_EVENT, SUCCESS_EVENT, FAILURE_EVENT, UNKNOWN_EVENT]


def timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(_TIME), text.try_cast("timestamp"))


def number(text: Column) -> Column:
    """Parse a double, allowing a sign, decimal point, exponent and surrounding whitespace."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it overflowed to infinity."""
    return F.when(F.abs(value) < math.inf, value)


def to_exact_int(text: Column, value: Column) -> Column:
    """Cast a parsed ``number`` to a 32-bit integer; null unless the text is exactly that integer."""
    is_inexact = text.rlike(_HIGH_PRECISION) | ((value == 0) & text.rlike(_NONZERO))
    is_integer = (value % 1 == 0) & (
        (F.octet_length(text) < _MIN_INEXACT_LENGTH) | ~is_inexact
    )
    return F.when(
        is_integer & value.between(-(2**31), 2**31 - 1), value.try_cast("int")
    )


def type_code(msg: Column) -> Column:
    """Map a message to an integer event type code. Unrecognized messages count as failures."""
    code = F.when(msg.isNull(), _EVENT_TYPES.index(UNKNOWN_EVENT))
    for message, label in _TYPE_BY_MESSAGE.items():
        code = code.when(msg == message, _EVENT_TYPES.index(label))
    return code.otherwise(_EVENT_TYPES.index(FAILURE_EVENT))


def event_type(code: Column) -> Column:
    """Return the event type label for a ``type_code``."""
    return F.lit(_EVENT_TYPES)[code]


def has_event_type(msg: Column, event_types: Collection[str]) -> Column:
    """Check whether a message maps to one of ``event_types``. Supports predicate pushdown."""
    included = [
        message for message, label in _TYPE_BY_MESSAGE.items() if label in event_types
    ]
    excluded = [message for message in _TYPE_BY_MESSAGE if message not in included]
    predicate = (
        ~msg.isin(excluded) if FAILURE_EVENT in event_types else msg.isin(included)
    )
    return predicate | msg.isNull() if UNKNOWN_EVENT in event_types else predicate

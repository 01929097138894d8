"""Sentiment scale constants and column functions for parsing and validating model scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions import ColumnOrName, as_column

# The score range requested from the model, and the fallback for an unusable response.
MIN_SCORE = -10.0
MAX_SCORE = 10.0
FALLBACK_SCORE = 0.0

# An ASCII decimal with optional sign, point and exponent. A plain cast would also accept "1d" and "0x1p3".
DECIMAL_REGEX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_finite(score: ColumnOrName) -> Column:
    """Check whether a score is finite. Spark orders NaN above infinity, so the upper bound excludes both."""
    score = as_column(score)
    return (score > -math.inf) & (score < math.inf)


def is_on_scale(score: ColumnOrName) -> Column:
    """Check whether a score is in [-10, 10]. Models are prompted for this range but may exceed it."""
    return as_column(score).between(MIN_SCORE, MAX_SCORE)


def is_trusted(score: ColumnOrName) -> Column:
    """Check whether a score is in range and differs from the fallback used for failed calls."""
    return is_on_scale(score) & (as_column(score) != FALLBACK_SCORE)


def parse_number(response: ColumnOrName) -> Column:
    """Parse an entire response as a finite number, or return null. Numbers within prose are not extracted."""
    response = as_column(response)
    number = response.try_cast("double")
    return F.when(response.rlike(DECIMAL_REGEX) & is_finite(number), number)


def polarity(score: ColumnOrName) -> Column:
    """Return the sign of a score as "negative", "zero" or "positive"."""
    score = as_column(score)
    return (
        F.when(score < 0, "negative")
        .when(score > 0, "positive")
        .when(score == 0, "zero")
    )


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate that checks for multiple distinct values in a group. Unlike a variance check, it is exact."""
    return F.min(value) < F.max(value)

"""Strict text-to-type conversions used by every reader of typed retail data.

They are Column expressions (JVM-side, inside whole-stage codegen), never Python
UDFs. A value that does not match its pattern is NULL instead of an error, so one
bad field never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only ('8.9', '1e3', ' 7' and full-width digits
# do not qualify). ``\z`` anchors at the true end: ``$`` would also accept a
# trailing line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Plain decimal or exponent literal: '12', '-3.50', '.5', '7.', '1e-3', '+2.5E4'.
# Words such as 'NA', 'NaN' or 'Infinity' do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Texts that mean "no value" in delimited files besides the empty field.
NULL_TOKENS = ("\\N",)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: str | Column) -> Column:
    """BIGINT from sign-and-digits text; NULL when malformed or out of range."""
    t = as_column(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(text: str | Column) -> Column:
    """INT from sign-and-digits text; NULL when malformed or out of range."""
    t = as_column(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(text: str | Column) -> Column:
    """DOUBLE from a decimal or exponent literal; NULL when malformed or infinite."""
    t = as_column(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_boolean(text: str | Column) -> Column:
    """BOOLEAN from 'true' or 'false' in any letter case; anything else is NULL."""
    lowered = F.lower(as_column(text))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def null_if_missing(text: str | Column) -> Column:
    """Empty fields and the ``\\N`` marker become NULL; other text is kept as is."""
    t = as_column(text)
    return F.when((t != "") & ~t.isin(*NULL_TOKENS), t)

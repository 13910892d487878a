"""Lenient parsing of text fields into typed values.

Dirty inputs hold junk such as ``NA``, ``87%``, ``100.0.0`` or `` 72.5 ``.
Each parser gates the text with a regular expression and only then casts it
with ``try_cast``, so junk becomes null instead of failing the job under
ANSI mode, and so formats a plain cast would accept (``inf``, ``1.0f``)
are not let through by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding whitespace: space, tab, LF, VT, FF and CR.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# A decimal integer with an optional sign.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"

# A decimal or exponent number: 72.5, .5, 5., 1e2, -3.0E-4.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO date-time with an optional fraction of up to six digits.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def strip(c: Column) -> Column:
    """Remove surrounding whitespace, including tabs and carriage returns."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_int(c: Column, to: str = "int") -> Column:
    """Trimmed decimal integer, else null (overflow is null too)."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_INTEGER), t.try_cast(to))


def parse_float(c: Column, to: str = "float") -> Column:
    """Trimmed decimal or exponent number as a float; ``NaN`` is NaN; else null."""
    t = strip(c)
    return (F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(to))
            .when(t == F.lit("NaN"), F.lit(float("nan")).cast(to)))


def parse_iso_timestamp(c: Column) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` as a zone-free timestamp, else null."""
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))

"""Scalar cleaning rules as Column expressions.

They run inside whole-stage code generation in every job that parses staging text;
none of them is a Python UDF. ANSI mode is assumed on, so every conversion uses a
``try_`` form and yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO form: date, 'T' or space, time, optional fraction, optional Z or +HH:MM.
ISO_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|\+\d{2}:\d{2})?\z"
# Accepted Russian form: dd.MM.yyyy HH:mm:ss, always UTC.
RU_TIMESTAMP = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2}:\d{2})\z"
UNSIGNED_DECIMAL = r"^\d+(\.\d+)?\z"
DIGITS = r"^\d+\z"
VALID_INN = r"^(\d{10}|\d{12})\z"
# Lower-cased spellings of a true or false flag in the exports.
TRUE_WORDS = ["true", "да", "1"]
FALSE_WORDS = ["false", "нет", "0"]
# Evidence grades, A strongest.
EVIDENCE_LEVELS = ["A", "B", "C", "D"]


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim ASCII spaces at both ends; an empty result is NULL."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def digits_only(c: Column | str) -> Column:
    """Remove every non-digit; the empty string stays empty (callers decide)."""
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def digits_or_null(c: Column | str) -> Column:
    d = digits_only(c)
    return F.when(d != "", d)


def is_valid_inn(c: Column | str) -> Column:
    """10 or 12 digits, no checksum. NULL input gives false."""
    return F.coalesce(col_(c).rlike(VALID_INN), F.lit(False))


def parse_money(c: Column | str) -> Column:
    """Spaces (U+0020) deleted, comma to dot, unsigned decimal rounded half-up to 2 places.

    Negative amounts, words, thousands dots and non-breaking spaces give NULL, and so
    does a value too large for decimal(18,2).
    """
    s = F.translate(F.regexp_replace(col_(c), " ", ""), ",", ".")
    return F.when(s.rlike(UNSIGNED_DECIMAL), s.try_cast("decimal(18,2)"))


def parse_bool(c: Column | str) -> Column:
    v = F.lower(F.trim(col_(c)))
    return F.when(v.isin(TRUE_WORDS), F.lit(True)).when(v.isin(FALSE_WORDS), F.lit(False))


def parse_unsigned_int(c: Column | str) -> Column:
    t = F.trim(col_(c))
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def parse_timestamp(c: Column | str) -> Column:
    """ISO or dd.MM.yyyy timestamps to UTC with microseconds; anything else NULL."""
    t = F.trim(col_(c))
    zoned = F.when(t.endswith("Z") | t.contains("+"), t).otherwise(F.concat(t, F.lit("Z")))
    return (
        F.when(t.rlike(ISO_TIMESTAMP), F.try_to_timestamp(zoned))
        .when(t.rlike(RU_TIMESTAMP), F.try_to_timestamp(F.regexp_replace(t, RU_TIMESTAMP, "$3-$2-$1 $4Z")))
    )


def parse_contract_date(c: Column | str) -> Column:
    """yyyy-MM-dd, yyyy-MM-ddT00:00:00 or dd.MM.yyyy; anything else (00.00.0000) NULL."""
    t = F.trim(col_(c))
    iso = r"^(\d{4}-\d{2}-\d{2})(T00:00:00)?\z"
    ru = r"^(\d{2})\.(\d{2})\.(\d{4})\z"
    as_iso = F.regexp_extract(t, iso, 1)
    as_ru = F.concat_ws("-", F.regexp_extract(t, ru, 3), F.regexp_extract(t, ru, 2), F.regexp_extract(t, ru, 1))
    fmt = F.lit("yyyy-MM-dd")
    return (
        F.when(t.rlike(iso), F.to_date(F.try_to_timestamp(as_iso, fmt)))
        .when(t.rlike(ru), F.to_date(F.try_to_timestamp(as_ru, fmt)))
    )


def fold_text(c: Column | str) -> Column:
    """Lower-case and collapse every Unicode white-space run (incl. no-break space) to one space."""
    return F.regexp_replace(F.lower(col_(c)), r"(?U)\s+", " ")

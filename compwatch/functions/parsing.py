"""Column expressions that type the raw sensor text.

All of them are plain Spark SQL expressions, so they run inside whole-stage
code generation and push no Python into the scan.

Rules:

* a field equal to one of the missing-value tokens is null;
* a number is, after trimming ASCII white space, an optionally signed ASCII
  decimal with an optional exponent (nearest double, infinite beyond the
  range) or ``inf``/``infinity`` in any case with an optional sign;
* the label is that number truncated toward zero, null when infinite or
  outside the int range;
* a reading time is ``yyyy-MM-dd HH:mm:ss`` or the same with ``T`` for the
  space, optionally with a dot and 1 to 6 fraction digits, read as UTC;
* a compressor code is the text trimmed and upper-cased, null when blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from compwatch.config import MISSING_TOKENS

# Patterns end in \z, as $ also matches before a line break at the end of a text.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
INT_LOW = -2147483649.0
INT_HIGH = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the text equals one of the missing-value tokens."""
    return _col(c).isin(*MISSING_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The text, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing_token(c), c)


def is_missing(c: Column | str) -> Column:
    """Null or a missing-value token."""
    c = _col(c)
    return c.isNull() | is_missing_token(c)


ASCII_SPACE = " \t\n\x0b\x0c\r"
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INFINITIES = {"inf": float("inf"), "+inf": float("inf"), "infinity": float("inf"), "+infinity": float("inf"),
              "-inf": float("-inf"), "-infinity": float("-inf")}


def lenient_double(c: Column | str) -> Column:
    """Parse sensor text to double; missing or malformed text gives null.

    One trim, one regular-expression test and a set lookup per value.
    """
    c = null_if_token(c)
    t = F.btrim(c, F.lit(ASCII_SPACE))
    lowered = F.lower(t)
    out = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    for text, value in INFINITIES.items():
        out = out.when(lowered == F.lit(text), F.lit(value))
    return out


def is_valid_number(c: Column | str) -> Column:
    """Text that is neither missing nor malformed as a number."""
    t = F.btrim(_col(c), F.lit(ASCII_SPACE))
    return t.rlike(PLAIN_DECIMAL) | F.lower(t).isin(*INFINITIES)


def truncate_to_int(d: Column) -> Column:
    """Truncate toward zero; null when infinite, NaN or beyond the int range."""
    return F.when((d > F.lit(INT_LOW)) & (d < F.lit(INT_HIGH)), d.cast("int"))


def lenient_label(c: Column | str) -> Column:
    """Parse the digital COMP signal to the integer air_intake label."""
    return truncate_to_int(lenient_double(c))


def parse_reading_time(c: Column | str) -> Column:
    """Parse reading-time text as a UTC timestamp; other text gives null."""
    c = null_if_token(c)
    ok = c.rlike(TIME_PATTERN)
    base = F.try_to_timestamp(
        F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit("+0000")),
        F.lit("yyyy-MM-dd HH:mm:ssZ"),
    )
    fraction = F.when(F.length(c) > 19, F.rpad(F.substring(c, 21, 6), 6, "0").cast("bigint")) \
        .otherwise(F.lit(0).cast("bigint"))
    return F.when(ok & base.isNotNull(),
                  F.timestamp_micros(F.unix_micros(base) + fraction))


def parse_log_time(c: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as UTC; anything else is null."""
    c = _col(c)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(ok, parsed)


def trim_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE))


def normalize_unit(c: Column | str) -> Column:
    """Compressor code: trimmed and upper-cased, null when null or blank."""
    t = F.upper(trim_ascii(c))
    return F.when(t != "", t)


def is_nan_or_null(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def clean_double(c: Column | str) -> Column:
    """The value, with NaN turned into null (NaN counts as missing)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))

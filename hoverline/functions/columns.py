"""Scalar column expressions.

Each function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation instead of running Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoverline.schemas import HEIGHT_ERROR_CODES

MICROS_PER_DAY = 86_400_000_000

# ISO date-time with a space or T, optional fraction of up to six digits and
# an optional numeric UTC offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}(:?\d{2})?)?$"
ISO_OFFSET_PATTERN = r"[+-]\d{2}(:?\d{2})?$"

# A comma and the CSV field after it; commas between double quotes belong to the field.
CSV_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the value is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value is kept as a double."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def read_number(text: Column | str) -> Column:
    """Text as a double; null when it is not a decimal number, such as ``12d`` or ``0x1p3``."""
    t = _col(text).cast("string")
    return F.when(~t.rlike(r"[0-9.][dDfF]\s*$|[xX]"), t.try_cast("double"))


def valid_height(c: Column | str = "height_cm") -> Column:
    """True for a real height reading: a number that is not an error code."""
    c = _col(c)
    return is_number(c) & ~c.isin(*HEIGHT_ERROR_CODES)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the Unix epoch, with the microsecond fraction."""
    return F.unix_micros(_col(ts)) / F.lit(1e6)


def parse_iso_instant(text: Column | str) -> Column:
    """Read ISO date-time text as an instant; null when it does not parse.

    Surrounding spaces are removed. Text without an offset is read as UTC, so
    the result never depends on the session time zone.
    """
    t = F.trim(_col(text))
    zoned = F.when(t.rlike(ISO_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("+00:00")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def resolved_flow(current: Column | str, legacy: Column | str) -> Column:
    """Flow from the current API, else the legacy API, else 0.0 (failed read)."""
    return F.coalesce(_col(current), _col(legacy), F.lit(0.0))


def planar_speed(vx: Column | str, vy: Column | str) -> Column:
    """Length of the planar flow vector, unrounded."""
    vx, vy = _col(vx), _col(vy)
    return F.sqrt(vx * vx + vy * vy)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields; double quotes enclose commas.

    Enclosing quotes are removed and doubled quotes inside them are unescaped.
    Lines without any quote take a plain split.
    """
    line = _col(line)
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)) \
        .otherwise(F.transform(parts, unquote))


def flight_log_name(started_at: Column | str) -> Column:
    """A run's log name from its start time: ``flight_YYYYmmdd_HHMMSS``."""
    return F.concat(F.lit("flight_"), F.date_format(_col(started_at), "yyyyMMdd_HHmmss"))


def mean(c: Column | str) -> Column:
    """Mean of the non-null values (an aggregate)."""
    return F.avg(_col(c))


def sample_variance(c: Column | str) -> Column:
    """Sample variance of the non-null values (an aggregate), null below two."""
    return F.var_samp(_col(c))


def sql_sample_variance(x: str) -> str:
    """The same sample variance in DuckDB SQL, for reference queries."""
    return f"var_samp({x})"


def sql_mean(x: str) -> str:
    """The same mean in DuckDB SQL, for reference queries."""
    return f"avg({x})"

"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Times are computed from epoch seconds, which
makes hour and day boundaries UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Decimal text accepted by the strict numeric reader: optional blanks and
# sign, digits with an optional fraction, an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Archive time text: 'YYYY-MM-DDTHH:MM:SS', always UTC.
ARCHIVE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sensor_key(type_name: Column | str, sensor_id: Column | str) -> Column:
    """Archive key of a sensor: lower-cased type name, '_sensor_', the id.

    A missing type name is written as 'none', as a text conversion of a
    missing value lower-cased would read.
    """
    return F.concat(
        F.coalesce(F.lower(_col(type_name)), F.lit("none")),
        F.lit("_sensor_"),
        _col(sensor_id).cast("string"),
    )


def city_from_location(location: Column | str) -> Column:
    """Text before the first comma, untrimmed; the whole text without a comma."""
    return F.substring_index(_col(location), ",", 1)


def strict_number(text: Column | str, strict: bool = True) -> Column:
    """Decimal text to DOUBLE; other text fails the job, or is null when lenient."""
    t = _col(text)
    bad = F.raise_error(F.concat(F.lit("not a number: '"), t, F.lit("'"))) if strict else F.lit(None)
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_TEXT), F.trim(t).cast("double"))
        .otherwise(bad.cast("double"))
    )


def parse_archive_time(text: Column | str) -> Column:
    """Archive time text 'YYYY-MM-DDTHH:MM:SS' read as a UTC instant.

    Text of any other shape fails the job; null stays null.
    """
    t = _col(text)
    parsed = F.concat(t, F.lit("Z")).cast("timestamp")
    return (
        F.when(t.isNull(), F.lit(None).cast("timestamp"))
        .when(t.rlike(ARCHIVE_TIME_TEXT), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("not an archive time: '"), t, F.lit("'"))).cast("timestamp"))
    )


# A date, a time of day and perhaps an offset; Spark's own cast would also take a bare year or date.
LOCAL_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def parse_local_time(text: Column | str) -> Column:
    """ISO local date-time text to wall-clock time, the offset dropped, not applied.

    '2024-02-01T00:30:00+01:00' becomes 2024-02-01 00:30:00. Text that is
    not an ISO date-time fails the job; null stays null.
    """
    t = _col(text)
    wall = t.cast("timestamp_ntz")
    return (
        F.when(t.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(t.rlike(LOCAL_TIME_TEXT), wall)
        .otherwise(F.raise_error(F.concat(F.lit("not an ISO date-time: '"), t, F.lit("'"))).cast("timestamp_ntz"))
    )


def calendar_parts(df: DataFrame, time_text_col: str = "datetime") -> DataFrame:
    """Add ``local_time`` and zero-padded text parts of the local calendar."""
    local = parse_local_time(time_text_col)
    return df.withColumn("local_time", local).withColumns({
        "date": F.date_format("local_time", "yyyy-MM-dd"),
        "date_year": F.date_format("local_time", "yyyy"),
        "date_month": F.date_format("local_time", "MM"),
        "date_day": F.date_format("local_time", "dd"),
        "date_year_month": F.date_format("local_time", "yyyy-MM"),
    })


def _epoch_floor(ts: Column, seconds: int) -> Column:
    s = F.unix_seconds(ts)
    return s - F.pmod(s, F.lit(seconds))


def hour_bucket(ts: Column | str) -> Column:
    """The instant floored to the start of its UTC hour."""
    return F.timestamp_seconds(_epoch_floor(_col(ts), SECONDS_PER_HOUR))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date((_epoch_floor(_col(ts), SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("int"))


def utc_instant(day: dt.date | str) -> Column:
    """Literal instant of midnight UTC starting ``day``."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


def as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def day_sequence(begin: dt.date | str, end: dt.date | str, step_days: int = 1) -> Column:
    """Array of days from ``begin`` to ``end``, both included; empty if begin > end."""
    b, e = F.lit(as_date(begin)), F.lit(as_date(end))
    seq = F.sequence(b, e, F.expr(f"INTERVAL {int(step_days)} DAYS"))
    return F.when(b <= e, seq).otherwise(F.array().cast("array<date>"))


def date_spine(spark: SparkSession, begin: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``begin`` to ``end``, both ends included."""
    return spark.range(1).select(F.explode(day_sequence(begin, end)).alias("day"))


def quote_ident(name: Column | str) -> Column:
    """Wrap a name in backticks, doubling backticks inside it."""
    return F.concat(F.lit("`"), F.replace(_col(name), F.lit("`"), F.lit("``")), F.lit("`"))


def quote_ident_text(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified_name(schema: Column | str, table: Column | str, quoted: bool = False) -> Column:
    """'schema.table', or '`schema`.`table`' with each part quoted."""
    if quoted:
        return F.concat(quote_ident(schema), F.lit("."), quote_ident(table))
    return F.concat(_col(schema), F.lit("."), _col(table))


def request_url(base: str, params: list[tuple[str, Column]]) -> Column:
    """``base`` followed by url-encoded query parameters."""
    parts: list[Column] = [F.lit(base)]
    for i, (key, value) in enumerate(params):
        parts.append(F.lit(("?" if i == 0 else "&") + key + "="))
        parts.append(F.url_encode(value.cast("string")))
    return F.concat(*parts)


def node_class(name: Column | str, is_cached: Column | str) -> Column:
    """First that applies: cached, templated (has '.{'), table (has '.'), view."""
    n = _col(name)
    return (
        F.when(_col(is_cached), F.lit("cached"))
        .when(n.contains(".{"), F.lit("templated"))
        .when(n.contains("."), F.lit("table"))
        .otherwise(F.lit("view"))
    )


def without_nan(c: Column | str) -> Column:
    """The value as DOUBLE with NaN turned into null, so means skip it."""
    x = _col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))

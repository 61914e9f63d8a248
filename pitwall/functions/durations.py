"""Lap and sector durations on the wire.

Current feeds write ``HH:MM:SS:FFFF`` where ``FFFF`` counts ten-thousandths of a
second; older feeds write ``[D days ]HH:MM:S[.fraction]``.  Parsing is exact
integer arithmetic; nothing goes through floating point.
"""

from pyspark.sql import Column, functions as F

# HH:MM:SS:FFFF, exactly two, two, two and four ASCII digits.
MODERN_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{4}\z"
# Optional "<d> days ", two-digit hours and minutes, seconds of any width, optional fraction.
LEGACY_PATTERN = r"^(?:([0-9]+)\s+days\s+)?([0-9]{2}):([0-9]{2}):([0-9]+)(?:\.([0-9]+))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_modern_duration_ms(c) -> Column:
    """``HH:MM:SS:FFFF`` to whole milliseconds: the last field is divided by ten
    and truncated.  Anything else gives NULL."""
    c = _col(c)
    hours, minutes, seconds, ticks = (F.substring(c, pos, n).cast("bigint") for pos, n in ((1, 2), (4, 2), (7, 2), (10, 4)))
    ms = ((hours * 60 + minutes) * 60 + seconds) * 1000 + F.floor(ticks / 10).cast("bigint")
    return F.when(c.rlike(MODERN_PATTERN), ms)


def parse_legacy_duration_ms(c) -> Column:
    """``[D days ]HH:MM:S[.fraction]`` to the exact total, truncated to whole
    milliseconds.  Oversized day or second fields give NULL instead of overflowing."""
    c = _col(c)
    day_text, hour_text, minute_text, second_text, fraction = (F.regexp_extract(c, LEGACY_PATTERN, i) for i in range(1, 6))
    days = F.when(day_text == "", F.lit(0).cast("bigint")).otherwise(day_text.try_cast("bigint"))
    hours = hour_text.try_cast("bigint")
    minutes = minute_text.try_cast("bigint")
    seconds = second_text.try_cast("bigint")
    frac_ms = F.rpad(fraction, 3, "0").cast("bigint")
    whole_minutes = F.try_add(F.try_multiply(days, F.lit(1440)), hours * 60 + minutes)
    total = F.try_add(
        F.try_add(F.try_multiply(whole_minutes, F.lit(60000)), F.try_multiply(seconds, F.lit(1000))),
        frac_ms,
    )
    return F.when(c.rlike(LEGACY_PATTERN), total)


def parse_duration_ms(c) -> Column:
    """Modern form, else legacy form, else NULL, as a long of milliseconds."""
    c = _col(c)
    return F.coalesce(parse_modern_duration_ms(c), parse_legacy_duration_ms(c)).cast("bigint")


def format_duration_us(us) -> Column:
    """Microseconds to ``HH:MM:SS:FFFF``.

    Rounds half to even to whole 100-microsecond ticks and carries into
    seconds, minutes and hours.  Hours do not wrap (100 h prints three digits).
    NULL stays NULL.
    """
    us = _col(us).cast("bigint")
    rest = F.pmod(us, F.lit(100))
    whole = F.call_function("div", us, F.lit(100)) - (us % 100 < 0).cast("bigint")
    ticks = whole + ((rest > 50) | ((rest == 50) & (whole % 2 != 0))).cast("bigint")
    seconds_total = F.floor(ticks / 10000).cast("bigint")
    hours = F.floor(seconds_total / 3600).cast("bigint")
    # Everything stands outside conditions, where Spark works out what is used twice only once.
    parts = [F.lpad(F.pmod(n, F.lit(size)).cast("string"), width, "0") for n, size, width in
             ((F.floor(seconds_total / 60).cast("bigint"), 60, 2), (seconds_total, 60, 2), (ticks, 10000, 4))]
    first = F.concat(F.repeat(F.lit("0"), hours.between(0, 9).cast("int")), hours.cast("string"))
    return F.concat(first, *(x for part in parts for x in (F.lit(":"), part)))

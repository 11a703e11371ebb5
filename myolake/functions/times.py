"""Parsing and rendering of timestamps as native column expressions.

Every function returns ``timestamp_ntz`` (zoneless wall time) and none depends on the session
time zone: components are extracted with regular expressions and assembled with
``try_make_timestamp_ntz``, which yields null for impossible calendar dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from myolake.functions.text import strip_space

# Device time text: year-month-day hour:minute:second, 1-2 digit fields, optional 1-6 digit fraction.
SIGNAL_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?$"
)

# ISO text as report documents carry it: a date, optionally a time with any fraction, then an
# optional Z or UTC offset.
REPORT_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def _assemble(text: Column, pattern: str, fraction_group: int | None) -> Column:
    def part(i):
        return F.regexp_extract(text, pattern, i)

    def num(i, default="0"):
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p).cast("int")

    seconds = num(6).cast("decimal(8,6)")
    if fraction_group is not None:
        frac = F.substring(F.concat(part(fraction_group), F.lit("000000")), 1, 6)
        seconds = F.concat(num(6).cast("string"), F.lit("."), frac).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)
    # make_timestamp rolls second 60 into the next minute; a real clock never shows it.
    return F.when(text.rlike(pattern) & (num(6) < 60), made)


def parse_signal_time(c: Column, keep_fraction: bool = True) -> Column:
    """Strict device-time rule.

    White space is trimmed; anything but ``yyyy-M-d H:m:s[.f{1,6}]`` naming a real calendar time
    (so empty text, ``NaT``, ``null``, ``T`` forms, ``Z``, offsets and dates alone) is null.
    Once the text matches, its digit runs are exactly the fields, so one extraction yields all.
    """
    text = strip_space(c)
    fields = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)

    def field(i):
        return F.get(fields, i).cast("int")

    seconds = field(5).cast("decimal(8,6)")
    if keep_fraction:
        frac = F.substring(F.concat(F.coalesce(F.get(fields, 6), F.lit("")), F.lit("000000")), 1, 6)
        seconds = F.concat(F.get(fields, 5), F.lit("."), frac).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(field(0), field(1), field(2), field(3), field(4), seconds)
    # make_timestamp rolls second 60 into the next minute; a real clock never shows it.
    return F.when(text.rlike(SIGNAL_TIME_PATTERN), F.when(field(5) < 60, made))


def parse_report_time(c: Column, as_of: Column) -> Column:
    """Lenient report-document rule: ``Z`` and offsets dropped keeping the wall time, fractions cut
    to microseconds, a bare date is midnight; empty, missing or unparseable text is ``as_of``."""
    text = F.trim(c)
    return F.coalesce(_assemble(text, REPORT_TIME_PATTERN, 7), as_of)


def iso_text(c: Column) -> Column:
    """Zoneless ISO rendering: ``yyyy-MM-ddTHH:mm:ss`` plus six fraction digits when non-zero."""
    # The text of a zoneless time has no zone in it; date_format would pass it through the session's.
    text = F.replace(c.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
    fraction = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    return F.when(fraction == "", text).otherwise(F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")))


def as_of_literal(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")

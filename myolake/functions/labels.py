"""Display labels of report pages, computed as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trimmed_hundredths(cents: Column) -> Column:
    """Render a non-negative number of hundredths without trailing zeros or point."""
    whole = F.floor(cents / 100).cast("bigint").cast("string")
    frac = F.lpad((cents % 100).cast("string"), 2, "0")
    return (
        F.when(cents % 100 == 0, whole)
        .when(cents % 10 == 0, F.concat(whole, F.lit("."), F.substring(frac, 1, 1)))
        .otherwise(F.concat(whole, F.lit("."), frac))
    )


def duration_label(seconds: Column) -> Column:
    """``Hh Mm Ss``, ``Mm Ss`` or ``Ss``; seconds rounded half up to hundredths. Hours never roll
    into days, so 90000 gives ``25h 0m 0s``."""
    s = seconds.cast("double")
    h = F.floor(s / 3600).cast("bigint")
    m = F.floor(F.pmod(s, F.lit(3600.0)) / 60).cast("bigint")
    cents = F.floor(F.pmod(s, F.lit(60.0)) * 100 + 0.5).cast("bigint")
    sec = F.concat(_trimmed_hundredths(cents), F.lit("s"))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(h > 0, F.concat(h.cast("string"), F.lit("h "), m.cast("string"), F.lit("m "), sec))
        .when(m > 0, F.concat(m.cast("string"), F.lit("m "), sec))
        .otherwise(sec)
    )


def accuracy_label(share: Column) -> Column:
    """Share in 0..1 as a percentage with one decimal: 0.87 gives ``87.0%``."""
    tenths = F.floor(share.cast("double") * 1000 + 0.5).cast("bigint")
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(tenths)
    return F.concat(
        sign, F.floor(mag / 10).cast("bigint").cast("string"), F.lit("."), (mag % 10).cast("string"), F.lit("%")
    )


def date_label(ts: Column) -> Column:
    """US display form in UTC, such as ``Jan 19, 2024, 12:00 AM``."""
    # The day and the clock are rendered apart, so that no step goes through the session's time zone.
    time = ts.cast("timestamp_ntz")
    day = F.date_format(F.to_date(time), "MMM d, yyyy")
    clock = F.concat(
        F.lpad(((F.hour(time) + 11) % 12 + 1).cast("string"), 2, "0"), F.lit(":"), F.lpad(F.minute(time).cast("string"), 2, "0")
    )
    return F.concat(day, F.lit(", "), clock, F.when(F.hour(time) < 12, F.lit(" AM")).otherwise(F.lit(" PM")))

"""Column expressions shared by the jobs: parsing feed text and scoring.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'm:ss.SSS' lap and session times, e.g. '1:23.456'.
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"
# Pit-stop durations: 'ss.SSS' below a minute, 'm:ss.SSS' above.
SECONDS_PATTERN = r"^(\d+)\.(\d{3})$"


def _regex_int(col: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(col, pattern, group).cast("long")


def lap_time_ms(col: Column | str) -> Column:
    """'m:ss.SSS' as whole milliseconds; '\\N', '' or any other text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(LAP_TIME_PATTERN)
    # Once the text is known to fit, its parts stand at fixed places around the colon.
    seconds = F.substring_index(c, ":", -1)
    ms = (F.substring_index(c, ":", 1).cast("long") * 60000
          + F.substring(seconds, 1, 2).cast("long") * 1000
          + F.substring(seconds, 4, 3).cast("long"))
    return F.when(ok, ms.cast("int"))


def duration_ms(col: Column | str) -> Column:
    """Pit-stop duration text ('ss.SSS' or 'm:ss.SSS') as whole milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    secs = _regex_int(c, SECONDS_PATTERN, 1) * 1000 + _regex_int(c, SECONDS_PATTERN, 2)
    return (F.when(c.rlike(SECONDS_PATTERN), secs)
            .when(c.rlike(LAP_TIME_PATTERN), lap_time_ms(c).cast("long")))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start from 'yyyy-MM-dd' and 'HH:mm:ss' text, read in UTC.

    NULL when either part is missing, is the '\\N' marker or does not parse;
    it never fails the job.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    text = F.concat(d, F.lit(" "), t, F.lit(" UTC"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss z"))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL if either part is NULL."""
    return F.concat(F.col(forename) if isinstance(forename, str) else forename, F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def place_score(position: Column | str, base: int = 11) -> Column:
    """Score of a finishing place: ``base - position``."""
    p = F.col(position) if isinstance(position, str) else position
    return F.lit(base) - p


def exact_median(col: Column | str) -> Column:
    """Exact median; with an even count, the mean of the two middle values."""
    return F.percentile(F.col(col) if isinstance(col, str) else col, F.lit(0.5))


def instant(when) -> Column:
    """A point in time as a TIMESTAMP literal, independent of any time zone.

    ``when`` is a naive UTC ``datetime`` (or an aware one).
    """
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(round(when.timestamp() * 1_000_000))))

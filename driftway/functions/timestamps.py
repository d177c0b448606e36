"""Reading the date and time spellings found in payloads as UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftway.functions.payload import trim_space

_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_LONG_DATE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
_EPOCH, _NEGATIVE_EPOCH = r"^[0-9]+$", r"^-[0-9]+$"
# First epoch second of year 1 and last one of year 9999.
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def parse_timestamp(text: Column, is_number: Column | None = None) -> Column:
    """UTC timestamp of an ISO instant, ISO date, 'Month D, YYYY' or epoch seconds.

    Seconds before 1970 are read only where ``is_number`` says that the value
    is a JSON number. Surrounding white space is ignored. Any other spelling, including
    day-first dates, gives NULL. Every form is an absolute instant: instants
    carry their offset, and dates land at UTC midnight whatever the session
    time zone.
    """
    t = trim_space(text)
    before_1970 = t.rlike(_NEGATIVE_EPOCH) & (F.lit(False) if is_number is None else is_number)
    epoch = F.when(t.rlike(_EPOCH) | before_1970, t.try_cast("bigint"))
    return (
        F.when(t.rlike(_ISO_INSTANT), t.try_cast("timestamp"))
        .when(t.rlike(_ISO_DATE), _utc_midnight(t.try_cast("date")))
        .when(t.rlike(_LONG_DATE), _utc_midnight(F.try_to_date(F.initcap(F.lower(t)), "MMMM d, yyyy")))
        .when(epoch.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(epoch))
    )


def _utc_midnight(day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), zero, zero, zero, timezone=F.lit("UTC")
    )

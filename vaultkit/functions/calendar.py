"""Date arithmetic and rounding helpers shared by the marts and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column as SCol
from pyspark.sql import functions as F


def month_start(d: SCol) -> SCol:
    """First day of the date's month."""
    return F.trunc(d, "month")


def month_offset(d: SCol, cohort: SCol) -> SCol:
    """Whole calendar months from cohort to d: 12 x year difference + month difference."""
    return ((F.year(d) - F.year(cohort)) * 12 + (F.month(d) - F.month(cohort))).cast("int")


def minutes_between(a: SCol, b: SCol) -> SCol:
    """Minutes from a to b (may be negative); dates count from midnight."""
    return F.timestamp_diff("MINUTE", a.cast("timestamp_ntz"), b.cast("timestamp_ntz"))


def business_date(run_date: _dt.date | str | None = None) -> _dt.date:
    """The date a daily run builds: the run date minus one day."""
    if run_date is None:
        run_date = _dt.date.today()
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return run_date - _dt.timedelta(days=1)


def round_ratio(num: SCol, den: SCol, out: str = "decimal(18,2)") -> SCol:
    """num / den rounded half away from zero to 2 places; NULL when den is 0 or NULL.

    Both inputs may carry up to 2 decimals. The quotient is formed exactly in
    integer decimal arithmetic (no floating point, no intermediate rounding):
    with A = 100 x num x 100 and B = 100 x den, the result x 100 is
    sign x floor((2|A| + |B|) / (2|B|)).
    """
    a = (num.cast("decimal(38,2)") * 10000).cast("decimal(38,0)")
    b = (den.cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    top = (F.abs(a) * 2 + F.abs(b)).cast("decimal(38,0)")
    bottom = (F.abs(b) * 2).cast("decimal(38,0)")
    floor_div = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = floor_div * F.signum(a).cast("decimal(1,0)") * F.signum(b).cast("decimal(1,0)")
    return F.when(b != 0, (signed / 100).cast(out))

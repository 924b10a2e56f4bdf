"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Percentages are computed in decimals, like the SQL they
mirror: `count * 100.0 / count` is a decimal division rounded half up, and
the reported figure is cast to double only at the end.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def hundred() -> Column:
    """decimal(4,1) 100.0, typed like the SQL literal 100.0."""
    return F.lit(Decimal("100.0"))


def one() -> Column:
    """decimal(2,1) 1.0, typed like the SQL literal 1.0."""
    return F.lit(Decimal("1.0"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: Column) -> Column:
    """Round half away from zero to 2 decimals (decimal or double input)."""
    return F.round(x, 2)


def pct(num: str | Column, den: str | Column) -> Column:
    """r2(100 * num / den) as a decimal; NULL when den is 0 or NULL."""
    return r2(col(num) * hundred() / F.nullif(col(den), F.lit(0)))


def ratio2(num: str | Column, den: str | Column) -> Column:
    """r2(num / den) as a decimal; NULL when den is 0 or NULL."""
    return r2(col(num) * one() / F.nullif(col(den), F.lit(0)))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals the way numpy does: rint(x * 100) / 100."""
    return F.rint(x * 100.0) / 100.0


def ntz(day: dt.date) -> Column:
    """Midnight of `day` as a timestamp_ntz literal (local wall-clock time)."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def flag(cond: Column) -> Column:
    """1 where cond is true, 0 where it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def local_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a local (timestamp_ntz) time.

    Built from the date and clock fields, so no session time zone is applied.
    """
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * 86400 + F.hour(c).cast("long") * 3600
            + F.minute(c).cast("long") * 60 + F.second(c).cast("long"))


def hour_start(c: Column) -> Column:
    """The local time truncated to the clock hour, as timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def handle_seconds(start: str = "ts_started", call_end: str = "ts_call_ended",
                   wrap_end: str = "ts_wrap_ended") -> Column:
    """Whole seconds from start to end of after-call work.

    The end is the wrap-up end, else the call end; both ends are truncated to
    the second before subtracting. A missing end or a negative span gives 0.
    """
    end = F.coalesce(F.col(wrap_end), F.col(call_end))
    span = local_seconds(end) - local_seconds(F.col(start))
    return F.greatest(span.cast("int"), F.lit(0))


def lead_age_days(call_ts: str = "ts_started", import_ts: str = "ts_imported") -> Column:
    """Days from the import date to the call date; NULL without an import."""
    return F.datediff(F.to_date(F.col(call_ts)), F.to_date(F.col(import_ts)))

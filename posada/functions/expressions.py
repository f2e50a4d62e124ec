"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  Money is kept as DECIMAL until the last projection; counts and ratios
are rounded with exact integer arithmetic rather than binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "cancelada"

# Event time text accepted from the stream: ISO date, 'T' or space, seconds, optional
# fraction of one to six digits, no zone (the text is UTC).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live_booking(estado: str | Column = "estado") -> Column:
    """A booking counts as live unless its status is NULL or exactly 'cancelada'.

    The comparison is exact: 'Cancelada' or 'cancelada ' are live.  Written as
    ``IS NOT NULL AND <>`` so it is never NULL and the scan can push it down.
    """
    c = col(estado)
    return c.isNotNull() & (c != F.lit(CANCELLED))


def is_live_charge(anulado: str | Column = "anulado") -> Column:
    """A charge line is live when ``anulado = 0``; a NULL flag is not live (never NULL)."""
    c = col(anulado)
    return c.isNotNull() & (c == F.lit(0))


def is_unpaid_live_charge(anulado: str | Column = "anulado",
                          pagado: str | Column = "pagado") -> Column:
    """``anulado = 0 AND pagado = 0``; NULL flags fail the test (never NULL)."""
    return is_live_charge(anulado) & col(pagado).isNotNull() & (col(pagado) == F.lit(0))


def year_of(d: str | Column) -> Column:
    return F.year(col(d)).cast("int")


def month_of(d: str | Column) -> Column:
    return F.month(col(d)).cast("int")


def period(d: str | Column = "fecha_inicio") -> list[Column]:
    """``anio`` and ``mes`` of a date."""
    return [year_of(d).alias("anio"), month_of(d).alias("mes")]


def utc_wall_clock(ts: str | Column) -> Column:
    """A timestamp as a zone-less UTC wall-clock value, whatever the session zone."""
    # Counted from the epoch: local clock time repeats an hour when summer time ends.
    seconds = (F.unix_micros(col(ts).cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_period(ts: str | Column) -> list[Column]:
    """``anio`` and ``mes`` of a timestamp read in UTC."""
    wall = utc_wall_clock(ts)
    return [F.year(wall).cast("int").alias("anio"), F.month(wall).cast("int").alias("mes")]


def nights(start: str | Column = "fecha_inicio", end: str | Column = "fecha_fin") -> Column:
    """Whole days from check-in to check-out; not clamped, so 0 or negative is possible."""
    return F.datediff(col(end), col(start)).cast("int")


def line_amount(price: str | Column = "precio_aplicado",
                qty: str | Column = "cantidad") -> Column:
    """Exact decimal amount of a charge line; NULL when the quantity is NULL."""
    return col(price) * col(qty)


def money(c: str | Column) -> Column:
    """Final projection of an exact decimal amount to DOUBLE, rounded to cents half-up."""
    return F.round(col(c), 2).cast("double")


def half_up_ratio(num: str | Column, den: str | Column, factor: int = 100,
                  scale: int = 2) -> Column:
    """``round(factor * num / den, scale)`` with exact half-up (away from zero) rounding.

    ``num`` and ``den`` are integer counts.  The quotient is formed in 64-bit integer
    arithmetic, ``(2 * m * |num| + den) div (2 * den)`` with ``m = factor * 10**scale``,
    so exact halves always round up, unlike rounding a binary double.  NULL when
    ``den`` is 0 or NULL.
    """
    m = factor * (10 ** scale)
    n = col(num).cast("long")
    d = F.nullif(col(den).cast("long"), F.lit(0))
    x = F.abs(n) * F.lit(2 * m) + d
    y = d * F.lit(2)
    q = ((x - x % y) / y).cast("long")
    return (F.signum(n) * q / F.lit(10 ** scale)).cast("double")


def charge_status(anulado: str | Column = "anulado", pagado: str | Column = "pagado") -> Column:
    """Display status of a charge line: 'Cancelado' if voided, else 'Pagado' if paid,
    else 'Pendiente'.  NULL flags count as not set."""
    return (F.when(F.coalesce(col(anulado) == 1, F.lit(False)), F.lit("Cancelado"))
            .when(F.coalesce(col(pagado) == 1, F.lit(False)), F.lit("Pagado"))
            .otherwise(F.lit("Pendiente")))


def event_time(text: str | Column = "timestamp") -> Column:
    """Event time of a charge event, read as UTC.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` with an optional
    fraction of up to six digits; any other text, an impossible date or NULL gives
    NULL.  Appending the zone designator makes the parse independent of the
    session time zone.
    """
    t = col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), parsed)


def iso_micros(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` text of a timestamp in UTC (six fraction digits)."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def format_dmy(d: str | Column) -> Column:
    """``dd/MM/yyyy`` text of a date, as statements print it."""
    return F.date_format(col(d), "dd/MM/yyyy")


def window_end(window: str | Column = "window") -> Column:
    return col(window).getField("end")

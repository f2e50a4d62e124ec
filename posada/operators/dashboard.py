"""Second-level figures over the monthly reports, as the dashboard shows them.

The inputs are report DataFrames (fresh from ``posada.operators.reports`` or read
back from the published CSV folders); each result is a small aggregate of a
report, which is itself one row per month or per month and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.operators import reports as _reports


def _mean_2dp(c: str):
    # Mean of values already rounded to cents, taken on exact decimals, then half-up.
    return F.round(F.avg(F.col(c).cast("decimal(20,2)")), 2).cast("double")


def dashboard_kpis(occupancy: DataFrame, revenue: DataFrame, cancellation: DataFrame,
                   frequent: DataFrame) -> DataFrame:
    """The four headline figures, as one row.

    ``ocupacion_promedio`` and ``tasa_cancelacion_promedio`` are unweighted means of
    the monthly percentages (not pooled rates); ``ingresos_totales`` sums the
    monthly totals; ``usuarios_frecuentes`` counts frequent-guest rows, that is
    user-months, not distinct users.  A figure of an empty report is NULL (the
    count is then 0).
    """
    occ = occupancy.agg(_mean_2dp("ocupacion_porcentaje").alias("ocupacion_promedio"))
    rev = revenue.agg(F.round(F.sum(F.col("ingresos_totales").cast("decimal(20,2)")), 2)
                      .cast("double").alias("ingresos_totales"))
    can = cancellation.agg(_mean_2dp("tasa_cancelacion").alias("tasa_cancelacion_promedio"))
    fre = frequent.agg(F.count(F.lit(1)).alias("usuarios_frecuentes"))
    return occ.crossJoin(rev).crossJoin(can).crossJoin(fre)


def report_totals(report: DataFrame, by: str, measure: str) -> DataFrame:
    """``measure`` summed per value of ``by`` (exact text for strings): a chart series.

    NULL measures are skipped; a group whose measures are all NULL sums to NULL.
    """
    return report.groupBy(by).agg(F.sum(measure).cast("long").alias(measure))


def chart_reservations_by_month(monthly: DataFrame) -> DataFrame:
    """Bookings per calendar month number summed across years."""
    return report_totals(monthly, "mes", "total_reservas")


CHART_RESERVATIONS_BY_MONTH_SQL = """
SELECT CAST(month(fecha_inicio) AS INTEGER) AS mes, COUNT(*) AS total_reservas
FROM reservas GROUP BY 1 ORDER BY 1
"""


def chart_bookings_by_room_type(popular: DataFrame) -> DataFrame:
    """Live bookings per room type (exact text) summed over all months."""
    return report_totals(popular, "tipo", "total_reservas")


CHART_BOOKINGS_BY_ROOM_TYPE_SQL = """
SELECT h.tipo, COUNT(*) AS total_reservas
FROM reservas r JOIN habitaciones h ON r.id_habitacion = h.id
WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def chart_units_by_service(top_services: DataFrame) -> DataFrame:
    """Units per catalog name summed over each month's top rows."""
    return report_totals(top_services, "nombre", "total_consumido")


def chart_visits_by_guest(visits: DataFrame) -> DataFrame:
    """Guest listings per full name (exact text) summed over all months."""
    return report_totals(visits, "nombre_completo", "total_visitas")


def dashboard_top_users(frequent: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` frequent-guest rows in report order, numbered from 1.

    Months come first in that order, so these are the earliest month's leaders.
    """
    head = frequent.orderBy("anio", "mes", F.desc("total_estadias"), "id").limit(n)
    # The window runs over at most n rows left by the limit.
    order = Window.orderBy("anio", "mes", F.desc("total_estadias"), "id")
    ranked = head.withColumn("posicion", F.row_number().over(order).cast("int"))
    return ranked.select("posicion", "anio", "mes", "id", "nombre_completo", "rol",
                         "total_estadias").orderBy("posicion")


def report_head(report: DataFrame, order: list, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in ``order`` (a preview; the limit is the feature)."""
    return report.orderBy(*order).limit(n)


CHART_UNITS_BY_SERVICE_SQL = """
SELECT nombre, CAST(SUM(total_consumido) AS BIGINT) AS total_consumido
FROM (""" + _reports.MONTHLY_TOP_SERVICES_SQL + """) t GROUP BY nombre
"""

CHART_VISITS_BY_GUEST_SQL = """
SELECT nombre_completo, CAST(SUM(total_visitas) AS BIGINT) AS total_visitas
FROM (""" + _reports.VISIT_FREQUENCY_SQL + """) t GROUP BY nombre_completo
"""

DASHBOARD_TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY anio, mes, total_estadias DESC, id) AS INTEGER) AS posicion,
       anio, mes, id, nombre_completo, rol, total_estadias
FROM (""" + _reports.FREQUENT_GUESTS_SQL + """) t
ORDER BY anio, mes, total_estadias DESC, id LIMIT 10
"""

# Means of values already rounded to cents, in integer cents, rounded half-up.
DASHBOARD_KPIS_SQL = """
SELECT
  (SELECT CAST((2 * SUM(CAST(round(ocupacion_porcentaje * 100) AS BIGINT)) + COUNT(ocupacion_porcentaje))
               // NULLIF(2 * COUNT(ocupacion_porcentaje), 0) AS DOUBLE) / 100
   FROM (""" + _reports.MONTHLY_OCCUPANCY_SQL + """) o) AS ocupacion_promedio,
  (SELECT CAST(SUM(CAST(round(ingresos_totales * 100) AS BIGINT)) AS DOUBLE) / 100
   FROM (""" + _reports.MONTHLY_REVENUE_SQL + """) r) AS ingresos_totales,
  (SELECT CAST((2 * SUM(CAST(round(tasa_cancelacion * 100) AS BIGINT)) + COUNT(tasa_cancelacion))
               // NULLIF(2 * COUNT(tasa_cancelacion), 0) AS DOUBLE) / 100
   FROM (""" + _reports.CANCELLATION_RATE_SQL + """) c) AS tasa_cancelacion_promedio,
  (SELECT COUNT(*) FROM (""" + _reports.FREQUENT_GUESTS_SQL + """) f) AS usuarios_frecuentes
"""

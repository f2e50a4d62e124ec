"""Monthly report jobs and the dashboard figures built on them.

Each query function takes ``(spark, tables_dir)``, scans the snapshots it needs
with their declared schemas and returns the report.  ``publish_reports`` is the
batch job: it writes every report folder as one ordered CSV with header (the
monthly reports have one row per month) or as range-sorted parts for the reports
that grow with the data (rooms, guests).  ``dashboard_from_reports`` reads the
published folders back the way the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.operators import dashboard as dash
from posada.operators import reports as rep
from posada.session import scratch_path
from posada.sources.sinks import write_report
from posada.sources.tables import Tables, read_report


def monthly_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per check-in month, every status counted."""
    return rep.monthly_reservations(Tables(spark, tables_dir).reservas)


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cancellation percentage by check-in month."""
    return rep.cancellation_rate(Tables(spark, tables_dir).reservas)


def monthly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rooms with a live check-in per month over all rooms."""
    t = Tables(spark, tables_dir)
    return rep.monthly_occupancy(t.reservas, t.habitaciones)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room, service and total revenue of live bookings per check-in month."""
    t = Tables(spark, tables_dir)
    return rep.monthly_revenue(t.reservas, t.consumo_servicio)


def popular_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live bookings per month and room, most booked first."""
    t = Tables(spark, tables_dir)
    return rep.popular_rooms(t.reservas, t.habitaciones)


def frequent_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-booking guest listings per month and person."""
    t = Tables(spark, tables_dir)
    return rep.frequent_guests(t.reservas, t.huesped_reserva, t.usuarios)


def visit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, distinct bookings and mean nights per month and person."""
    t = Tables(spark, tables_dir)
    return rep.visit_frequency(t.reservas, t.huesped_reserva, t.usuarios)


def guest_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of guests who stay again, by the month of their first stay and the months since."""
    t = Tables(spark, tables_dir)
    return rep.guest_retention_cohorts(t.reservas, t.huesped_reserva, t.usuarios)


def monthly_top_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten services by units per booking check-in month."""
    t = Tables(spark, tables_dir)
    return rep.monthly_top_services(t.consumo_servicio, t.reservas, t.servicios)


def monthly_revenue_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue of live bookings by room type."""
    t = Tables(spark, tables_dir)
    return rep.monthly_revenue_by_room_type(t.reservas, t.habitaciones, t.consumo_servicio)


def charges_on_cancelled_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live charges of cancelled bookings per check-in month."""
    t = Tables(spark, tables_dir)
    return rep.charges_on_cancelled_bookings(t.consumo_servicio, t.reservas)


def service_revenue_by_charge_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live service revenue by posting month."""
    return rep.service_revenue_by_charge_month(Tables(spark, tables_dir).consumo_servicio)


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures computed from freshly built reports."""
    t = Tables(spark, tables_dir)
    return dash.dashboard_kpis(
        rep.monthly_occupancy(t.reservas, t.habitaciones),
        rep.monthly_revenue(t.reservas, t.consumo_servicio),
        rep.cancellation_rate(t.reservas),
        rep.frequent_guests(t.reservas, t.huesped_reserva, t.usuarios))


def chart_reservations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per month number across years."""
    return dash.chart_reservations_by_month(monthly_reservations(spark, tables_dir))


def chart_bookings_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live bookings per room type."""
    return dash.chart_bookings_by_room_type(popular_rooms(spark, tables_dir))


def chart_units_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per service name over the monthly top-ten rows."""
    return dash.chart_units_by_service(monthly_top_services(spark, tables_dir))


def chart_visits_by_guest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest listings per full name."""
    return dash.chart_visits_by_guest(visit_frequency(spark, tables_dir))


def dashboard_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten rows of the frequent-guests report."""
    return dash.dashboard_top_users(frequent_guests(spark, tables_dir))


# Folder name, row order ("-" marks descending) and single-file flag of each report.
REPORT_FOLDERS = {
    "reservas_por_mes": (monthly_reservations, ["anio", "mes"], True),
    "tasa_cancelacion": (cancellation_rate, ["anio", "mes"], True),
    "ocupacion_hotelera": (monthly_occupancy, ["anio", "mes"], True),
    "ingresos_mensuales": (monthly_revenue, ["anio", "mes"], True),
    "servicios_mas_consumidos": (monthly_top_services, ["anio", "mes", "ranking"], True),
    "habitaciones_populares": (popular_rooms,
                               ["anio", "mes", "-total_reservas", "numero_habitacion"],
                               False),
    "usuarios_frecuentes": (frequent_guests, ["anio", "mes", "-total_estadias", "id"],
                            False),
    "frecuencia_visitas": (visit_frequency, ["anio", "mes", "-total_visitas", "id"],
                              False),
}


def publish_reports(spark: SparkSession, tables_dir: str, reports_dir: str,
                    names: list[str] | None = None) -> dict[str, str]:
    """Build and write the report folders under ``reports_dir``; returns name -> path.

    Monthly reports go to one CSV part each; the per-room and per-person reports
    are written as sorted parts because they grow with the data.  One action per
    report: nothing is previewed and then recomputed.
    """
    written = {}
    for name, (build, order, single) in REPORT_FOLDERS.items():
        if names and name not in names:
            continue
        path = f"{reports_dir.rstrip('/')}/{name}"
        cols = [F.desc(c[1:]) if c.startswith("-") else F.col(c) for c in order]
        write_report(build(spark, tables_dir), path, cols, single_file=single)
        written[name] = path
    return written


#: The column of each report whose sum is its control total.
CONTROL_TOTALS = {
    "reservas_por_mes": "total_reservas", "tasa_cancelacion": "reservas_canceladas",
    "ocupacion_hotelera": "habitaciones_ocupadas", "ingresos_mensuales": "ingresos_totales",
    "habitaciones_populares": "total_reservas", "usuarios_frecuentes": "total_estadias",
    "frecuencia_visitas": "total_visitas", "servicios_mas_consumidos": "total_consumido",
}


def control_totals(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Rows and control total of each published report, read back from its folder."""
    totals = None
    for name, column in CONTROL_TOTALS.items():
        # Only the total's column is read, found by its name in the header.
        rows = spark.read.option("header", True).csv(f"{reports_dir}/{name}")
        value = F.sum(F.col(column).cast("double")) if column in rows.columns else F.lit(None).cast("double")
        row = rows.agg(F.lit(name).alias("informe"), F.count("*").alias("filas"), value.alias("suma"))
        totals = totals.union(row) if totals else row
    return totals


def publish_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all eight monthly reports to a new folder; returns their row counts and control totals."""
    folder = scratch_path(spark, "reports")
    publish_reports(spark, tables_dir, folder)
    return control_totals(spark, folder)


PUBLISHED_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS informe, count(*) AS filas, CAST(sum({CONTROL_TOTALS[name]}) AS DOUBLE) AS suma FROM ({sql})"
    for name, sql in {
        "reservas_por_mes": rep.MONTHLY_RESERVATIONS_SQL, "tasa_cancelacion": rep.CANCELLATION_RATE_SQL,
        "ocupacion_hotelera": rep.MONTHLY_OCCUPANCY_SQL, "ingresos_mensuales": rep.MONTHLY_REVENUE_SQL,
        "habitaciones_populares": rep.POPULAR_ROOMS_SQL, "usuarios_frecuentes": rep.FREQUENT_GUESTS_SQL,
        "frecuencia_visitas": rep.VISIT_FREQUENCY_SQL, "servicios_mas_consumidos": rep.MONTHLY_TOP_SERVICES_SQL}.items())


OCCUPANCY_REPORT = T.StructType([
    T.StructField("anio", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("habitaciones_ocupadas", T.LongType()),
    T.StructField("total_habitaciones", T.LongType()),
    T.StructField("ocupacion_porcentaje", T.DoubleType())])
REVENUE_REPORT = T.StructType([
    T.StructField("anio", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("ingresos_reservas", T.DoubleType()),
    T.StructField("ingresos_servicios", T.DoubleType()),
    T.StructField("ingresos_totales", T.DoubleType())])
CANCELLATION_REPORT = T.StructType([
    T.StructField("anio", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("total_reservas", T.LongType()),
    T.StructField("reservas_canceladas", T.LongType()),
    T.StructField("tasa_cancelacion", T.DoubleType())])
FREQUENT_REPORT = T.StructType([
    T.StructField("anio", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("id", T.LongType()), T.StructField("nombre_completo", T.StringType()),
    T.StructField("rol", T.StringType()), T.StructField("total_estadias", T.LongType())])


def dashboard_from_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Headline figures from published report folders.

    Every CSV part is read, unreadable parts are skipped and an absent folder is an
    empty report.
    """
    base = reports_dir.rstrip("/")
    return dash.dashboard_kpis(
        read_report(spark, f"{base}/ocupacion_hotelera", OCCUPANCY_REPORT),
        read_report(spark, f"{base}/ingresos_mensuales", REVENUE_REPORT),
        read_report(spark, f"{base}/tasa_cancelacion", CANCELLATION_REPORT),
        read_report(spark, f"{base}/usuarios_frecuentes", FREQUENT_REPORT))

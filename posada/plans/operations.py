"""Operations, billing, audit, sales and analytics queries over a folder of snapshots.

Each function takes ``(spark, tables_dir)``, scans the whole tables it needs and
returns the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.operators import analytics, audits, billing, forecast, operations, packages, people, risk, rooms, sales
from posada.session import scratch_path
from posada.sources.sinks import write_snapshot, write_text_lines
from posada.sources.tables import TABLE_NAMES, Tables, read_sales_text


def status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row booking counts by status."""
    return operations.status_totals(Tables(spark, tables_dir).reservas)


def popular_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time five most consumed services by units."""
    return operations.popular_services(Tables(spark, tables_dir).consumo_servicio)


def reservations_per_guest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest rows per person."""
    return operations.reservations_per_guest(Tables(spark, tables_dir).huesped_reserva)


def operations_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards of the operations dashboard."""
    t = Tables(spark, tables_dir)
    return operations.operations_summary(t.reservas, t.consumo_servicio)


def list_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bookings numbered latest check-in first."""
    return operations.list_reservations(Tables(spark, tables_dir).reservas)


def recent_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest check-ins."""
    return operations.recent_reservations(Tables(spark, tables_dir).reservas)


def daily_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per check-in day."""
    return operations.daily_reservations(Tables(spark, tables_dir).reservas)


def reservation_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill of every booking with an existing room."""
    t = Tables(spark, tables_dir)
    return billing.reservation_bills(t.reservas, t.habitaciones, t.consumo_servicio)


def outstanding_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room cost plus live unpaid charges per booking."""
    t = Tables(spark, tables_dir)
    return billing.outstanding_balances(t.reservas, t.habitaciones, t.consumo_servicio)


def guest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person statement lines with bill breakdown."""
    t = Tables(spark, tables_dir)
    return billing.guest_statements(t.huesped_reserva, t.reservas, t.habitaciones,
                                    t.consumo_servicio)


def refresh_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking's refreshed stored total."""
    t = Tables(spark, tables_dir)
    return billing.refresh_totals(t.reservas, t.habitaciones, t.consumo_servicio)


def guest_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations, stay dates and spend per booking holder."""
    t = Tables(spark, tables_dir)
    return billing.guest_lifetime_value(t.reservas, t.usuarios, t.habitaciones,
                                        t.consumo_servicio)


def reservation_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest list of every existing booking."""
    t = Tables(spark, tables_dir)
    return audits.reservation_guests(t.huesped_reserva, t.reservas, t.usuarios)


def reservation_charge_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge ledger of every existing booking."""
    t = Tables(spark, tables_dir)
    return audits.reservation_charge_ledger(t.consumo_servicio, t.reservas)


def charge_ledger_for_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge ledger of the bookings that guests ask to settle."""
    t = Tables(spark, tables_dir)
    return audits.charge_ledger_for_bookings(t.consumo_servicio, t.solicitudes)


def booking_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision check of create and edit requests against stored bookings."""
    t = Tables(spark, tables_dir)
    return audits.booking_conflicts(t.solicitudes, t.reservas)


def overlapping_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-booking audit."""
    return audits.overlapping_bookings(Tables(spark, tables_dir).reservas)


def check_request_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence of every id each request names."""
    t = Tables(spark, tables_dir)
    return audits.check_request_references(t.solicitudes, t.usuarios, t.habitaciones,
                                           t.reservas, t.servicios, t.consumo_servicio)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan counts per referencing column."""
    t = Tables(spark, tables_dir)
    return audits.orphan_references(t.reservas, t.huesped_reserva, t.consumo_servicio,
                                    t.usuarios, t.habitaciones, t.servicios)


def duplicate_guest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People listed more than once on one booking."""
    return audits.duplicate_guest_rows(Tables(spark, tables_dir).huesped_reserva)


def charge_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied prices and names against the current catalog."""
    t = Tables(spark, tables_dir)
    return audits.charge_price_drift(t.consumo_servicio, t.servicios)


def room_nights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy in room-nights."""
    t = Tables(spark, tables_dir)
    return analytics.room_nights_by_month(t.reservas, t.habitaciones)


def room_nights_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room-night occupancy per room type and month."""
    t = Tables(spark, tables_dir)
    return analytics.room_nights_by_type(t.reservas, t.habitaciones)


def approx_distinct_guests_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct guests per check-in month."""
    t = Tables(spark, tables_dir)
    return analytics.approx_distinct_guests_by_month(t.reservas, t.huesped_reserva)


def stay_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay-length percentiles per room type."""
    t = Tables(spark, tables_dir)
    return analytics.stay_length_quantiles(t.reservas, t.habitaciones)


def free_room_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every room's unbroken runs of free nights."""
    t = Tables(spark, tables_dir)
    return rooms.free_room_periods(t.habitaciones, t.reservas)


def arrivals_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected check-ins of each day, as seen when its month begins."""
    return forecast.arrivals_forecast(Tables(spark, tables_dir).reservas)


def peak_rooms_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most rooms of each type in use on one night, per month."""
    t = Tables(spark, tables_dir)
    return rooms.peak_rooms_in_use(t.reservas, t.habitaciones)


def distinct_guests_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated different guests in every range of months, answered from stored monthly sketches."""
    t = Tables(spark, tables_dir)
    folder = scratch_path(spark, "guest-sketches")
    write_snapshot(analytics.monthly_guest_sketches(t.reservas, t.huesped_reserva), folder)
    return analytics.distinct_guests_by_period(spark.read.parquet(folder))


def duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that probably belong to one person under slightly different names."""
    return people.duplicate_people(Tables(spark, tables_dir).usuarios)


def service_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of services that guests often buy on the same booking."""
    t = Tables(spark, tables_dir)
    return packages.service_packages(t.consumo_servicio, t.reservas, t.servicios)


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product from the raw sales lines."""
    return sales.sales_by_product(Tables(spark, tables_dir).ventas)


def sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of the sales lines."""
    return sales.sales_total(Tables(spark, tables_dir).ventas)


def best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product with the highest revenue."""
    return sales.best_seller(Tables(spark, tables_dir).ventas)


def store_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the sales job."""
    return sales.store_sales_report(Tables(spark, tables_dir).ventas)


def cancellation_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation risk of evaluation and active bookings."""
    t = Tables(spark, tables_dir)
    return risk.cancellation_risk_scores(t.reservas, t.habitaciones, t.huesped_reserva)


def reservation_bill_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that cannot be billed because their room no longer exists."""
    t = Tables(spark, tables_dir)
    return billing.bill_errors(t.reservas, t.habitaciones)


def publish_store_sales(spark: SparkSession, sales_path: str, out_dir: str) -> DataFrame:
    """The whole sales job: read the headerless text file, write three text folders.

    ``{out_dir}/totales`` gets ``producto,total`` per product (as many files as
    tasks: it grows with the catalogue), ``{out_dir}/total`` the ``Total tienda``
    line and ``{out_dir}/mas_vendido`` the best seller (one small file each), each
    folder replaced as a whole.  Returns the lines written.
    """
    lines = sales.store_sales_report(read_sales_text(spark, sales_path))
    for archivo in ("totales", "total", "mas_vendido"):
        write_text_lines(lines.filter(lines.archivo == archivo), f"{out_dir.rstrip('/')}/{archivo}",
                         single_file=archivo != "totales")
    return lines


def sql_over_tables(spark: SparkSession, tables_dir: str, query: str,
                    args: dict[str, object] | None = None) -> DataFrame:
    """Run Spark SQL over the folder's tables, registered as temporary views by name.

    Values are bound as named parameters (``:name`` in the query), never pasted in.
    """
    t = Tables(spark, tables_dir)
    for name in TABLE_NAMES:
        t.read(name).createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})

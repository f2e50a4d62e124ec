"""Table maintenance jobs over the request logs.

``apply_operation`` runs an operation and writes its new snapshots, plus the rejected
requests with their ``motivo``, to a new folder; it never writes over the folder the tables
were read from.  Each query function takes ``(spark, tables_dir)``, does that in a new folder
under the session's shared one, and returns the per-request (or per-row) result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from posada.operators import admission, billing, catalog, maintenance, master, request_log, rooms
from posada.operators.maintenance import Outcome
from posada.session import scratch_path
from posada.sources.sinks import write_snapshot
from posada.sources.tables import Tables


def _validate_reservations(t: Tables) -> Outcome:
    return maintenance.validate_reservations(t.reservas)


def _validate_charges(t: Tables) -> Outcome:
    return maintenance.validate_charges(t.consumo_servicio)


def _validate_guests(t: Tables) -> Outcome:
    return maintenance.validate_guests(t.huesped_reserva)


def _validate_users(t: Tables) -> Outcome:
    return catalog.validate_catalog(t.read("usuarios", keep_password=True), "usuarios")


def _validate_rooms(t: Tables) -> Outcome:
    return catalog.validate_catalog(t.habitaciones, "habitaciones")


def _validate_services(t: Tables) -> Outcome:
    return catalog.validate_catalog(t.servicios, "servicios")


def _void_charges(t: Tables) -> Outcome:
    return maintenance.void_charges(t.solicitudes, t.consumo_servicio)


def _delete_charges(t: Tables) -> Outcome:
    return maintenance.delete_charges(t.bitacora_operaciones, t.consumo_servicio)


def _pay_charges(t: Tables) -> Outcome:
    return maintenance.pay_charges(t.solicitudes, t.consumo_servicio)


def _remove_guests(t: Tables) -> Outcome:
    return maintenance.remove_guests(t.solicitudes, t.huesped_reserva)


def _add_companions(t: Tables) -> Outcome:
    return maintenance.add_companions(t.solicitudes, t.reservas, t.usuarios, t.huesped_reserva)


def _post_charges(t: Tables) -> Outcome:
    return maintenance.post_charges(t.solicitudes, t.reservas, t.servicios, t.consumo_servicio)


def _purge_reservations(t: Tables) -> Outcome:
    return maintenance.purge_reservations(t.solicitudes, t.reservas, t.huesped_reserva,
                                          t.consumo_servicio)


def _cancel_reservations(t: Tables) -> Outcome:
    return maintenance.cancel_reservations(t.solicitudes, t.reservas, t.habitaciones)


def _amend_reservations(t: Tables) -> Outcome:
    return maintenance.amend_reservations(t.solicitudes, t.reservas)


def _settle_reservations(t: Tables) -> Outcome:
    return maintenance.settle_reservations(t.solicitudes, t.reservas, t.habitaciones,
                                           t.consumo_servicio)


def _admit_reservations(t: Tables) -> Outcome:
    return admission.admit_reservations(t.solicitudes, t.reservas, t.usuarios, t.habitaciones,
                                        t.huesped_reserva)


def _insert_catalog_rows(t: Tables) -> Outcome:
    users = t.read("usuarios", keep_password=True)
    return catalog.insert_catalog_rows(t.cambios_catalogo, users, t.habitaciones, t.servicios)


def _update_catalog_rows(t: Tables) -> Outcome:
    users = t.read("usuarios", keep_password=True)
    return catalog.update_catalog_rows(t.cambios_catalogo, users, t.habitaciones, t.servicios)


def _delete_catalog_rows(t: Tables) -> Outcome:
    users = t.read("usuarios", keep_password=True)
    return catalog.delete_catalog_rows(t.cambios_catalogo, users, t.habitaciones, t.servicios)


def _apply_request_log(t: Tables) -> Outcome:
    return request_log.apply_request_log(t.solicitudes, t.reservas, t.huesped_reserva,
                                         t.consumo_servicio, t.habitaciones, t.usuarios,
                                         t.servicios)


def _reservation_bills(t: Tables) -> Outcome:
    return Outcome(result=billing.reservation_bills(t.reservas, t.habitaciones,
                                                    t.consumo_servicio),
                   tables={"facturas": billing.reservation_bills(t.reservas, t.habitaciones,
                                                                 t.consumo_servicio)},
                   rejected=billing.bill_errors(t.reservas, t.habitaciones))


def _outstanding_balances(t: Tables) -> Outcome:
    balances = billing.outstanding_balances(t.reservas, t.habitaciones, t.consumo_servicio)
    return Outcome(result=balances, tables={"saldos": balances},
                   rejected=billing.bill_errors(t.reservas, t.habitaciones))


def _refresh_totals(t: Tables) -> Outcome:
    return Outcome(result=billing.refresh_totals(t.reservas, t.habitaciones, t.consumo_servicio),
                   tables={"reservas": billing.refreshed_bookings(t.reservas, t.habitaciones,
                                                                  t.consumo_servicio)},
                   rejected=billing.bill_errors(t.reservas, t.habitaciones))


def _validate_master_tables(t: Tables) -> Outcome:
    return master.validate_master_tables({name: t.read(name, keep_password=True) for name in master.MASTER_TABLES})


def _relocate_double_bookings(t: Tables) -> Outcome:
    return rooms.relocate_double_bookings(t.reservas, t.habitaciones)


OPERATIONS: dict[str, Callable[[Tables], Outcome]] = {
    "reservation_bills": _reservation_bills,
    "outstanding_balances": _outstanding_balances,
    "refresh_totals": _refresh_totals,
    "apply_request_log": _apply_request_log,
    "validate_reservations": _validate_reservations,
    "validate_charges": _validate_charges,
    "validate_guests": _validate_guests,
    "validate_users": _validate_users,
    "validate_rooms": _validate_rooms,
    "validate_services": _validate_services,
    "validate_master_tables": _validate_master_tables,
    "void_charges": _void_charges,
    "pay_charges": _pay_charges,
    "delete_charges": _delete_charges,
    "remove_guests": _remove_guests,
    "add_companions": _add_companions,
    "post_charges": _post_charges,
    "purge_reservations": _purge_reservations,
    "cancel_reservations": _cancel_reservations,
    "amend_reservations": _amend_reservations,
    "settle_reservations": _settle_reservations,
    "admit_reservations": _admit_reservations,
    "relocate_double_bookings": _relocate_double_bookings,
    "insert_catalog_rows": _insert_catalog_rows,
    "update_catalog_rows": _update_catalog_rows,
    "delete_catalog_rows": _delete_catalog_rows,
}


def apply_operation(spark: SparkSession, name: str, tables_dir: str, out_dir: str) -> Outcome:
    """Run one operation and write its new snapshots and rejected requests under ``out_dir``."""
    if out_dir.rstrip("/") == tables_dir.rstrip("/"):
        raise ValueError("new snapshots must go to a new folder, not over their input")
    outcome = OPERATIONS[name](Tables(spark, tables_dir))
    for table, df in outcome.tables.items():
        write_snapshot(df, f"{out_dir.rstrip('/')}/{table}.parquet")
    if outcome.rejected is not None:
        write_snapshot(outcome.rejected, f"{out_dir.rstrip('/')}/rechazadas_{name}.parquet")
    return outcome


def _written(spark: SparkSession, name: str, tables_dir: str) -> DataFrame:
    """The result of an operation whose new snapshots were written to a folder of their own."""
    return apply_operation(spark, name, tables_dir, scratch_path(spark, name)).result


def validate_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of every booking."""
    return _written(spark, "validate_reservations", tables_dir)


def validate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of every charge line."""
    return _written(spark, "validate_charges", tables_dir)


def validate_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of every person listed on a booking."""
    return _written(spark, "validate_guests", tables_dir)


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of every user account."""
    return _written(spark, "validate_users", tables_dir)


def validate_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of every room."""
    return _written(spark, "validate_rooms", tables_dir)


def validate_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of every service."""
    return _written(spark, "validate_services", tables_dir)


def validate_master_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest check of users, rooms, services and guests."""
    return _written(spark, "validate_master_tables", tables_dir)


def void_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges table after voiding the named lines."""
    return _written(spark, "void_charges", tables_dir)


def delete_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges table after deleting the lines that the journal names."""
    return _written(spark, "delete_charges", tables_dir)


def pay_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges table after paying the named lines."""
    return _written(spark, "pay_charges", tables_dir)


def remove_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest table after the removal requests."""
    return _written(spark, "remove_guests", tables_dir)


def add_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each companion request."""
    return _written(spark, "add_companions", tables_dir)


def post_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each charge posting request."""
    return _written(spark, "post_charges", tables_dir)


def purge_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed and remaining per table after purging named bookings."""
    return _written(spark, "purge_reservations", tables_dir)


def cancel_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled bookings and whether their room was released."""
    return _written(spark, "cancel_reservations", tables_dir)


def amend_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings changed by edit requests."""
    return _written(spark, "amend_reservations", tables_dir)


def settle_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and amount paid of each settle request."""
    return _written(spark, "settle_reservations", tables_dir)


def admit_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each booking request, admitted in arrival order."""
    return _written(spark, "admit_reservations", tables_dir)


def relocate_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming stays that lose a doubly booked room and where they move, also written as a new snapshot."""
    return _written(spark, "relocate_double_bookings", tables_dir)


def insert_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each catalog insert."""
    return _written(spark, "insert_catalog_rows", tables_dir)


def update_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each catalog update."""
    return _written(spark, "update_catalog_rows", tables_dir)


def delete_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows deleted and requests without effect per catalog table."""
    return _written(spark, "delete_catalog_rows", tables_dir)


def apply_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every request when the whole log is replayed in order."""
    return _written(spark, "apply_request_log", tables_dir)

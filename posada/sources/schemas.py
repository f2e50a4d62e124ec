"""Declared schemas of the operational tables, the charge events and the request logs.

Column names and enum values are Spanish because that is how the source systems
write them.  Every table is read with one of these schemas, bound by column name,
so a reordered or widened file never shifts values into the wrong column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# A booking's total sums any number of charge lines.
TOTAL = T.DecimalType(20, 2)

USUARIOS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("nombre_completo", T.StringType()),
    T.StructField("rol", T.StringType()),
    T.StructField("activo", T.IntegerType()),
    T.StructField("fecha_registro", T.TimestampType()),
])

HABITACIONES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("numero_habitacion", T.IntegerType()),
    T.StructField("piso", T.IntegerType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("capacidad", T.IntegerType()),
    T.StructField("precio", MONEY),
    T.StructField("estado", T.StringType()),
])

SERVICIOS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("precio", MONEY),
    T.StructField("disponibilidad", T.StringType()),
])

RESERVAS = T.StructType([
    T.StructField("id_reserva", T.LongType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("id_habitacion", T.LongType()),
    T.StructField("fecha_inicio", T.DateType()),
    T.StructField("fecha_fin", T.DateType()),
    T.StructField("estado", T.StringType()),
    T.StructField("fecha_creacion", T.TimestampType()),
    T.StructField("precio_total", TOTAL),
])

HUESPED_RESERVA = T.StructType([
    T.StructField("id_huesped_reserva", T.LongType()),
    T.StructField("id_reserva", T.LongType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("rol", T.StringType()),
])

CONSUMO_SERVICIO = T.StructType([
    T.StructField("id_consumo", T.LongType()),
    T.StructField("id_reserva", T.LongType()),
    T.StructField("id_huesped_reserva", T.LongType()),
    T.StructField("id_servicio", T.LongType()),
    T.StructField("nombre_servicio", T.StringType()),
    T.StructField("precio_aplicado", MONEY),
    T.StructField("cantidad", T.IntegerType()),
    T.StructField("anulado", T.IntegerType()),
    T.StructField("fecha_anulacion", T.TimestampType()),
    T.StructField("fecha_consumo", T.TimestampType()),
    T.StructField("pagado", T.IntegerType()),
])

# The nine fields of a charge event as the stream's JSON files carry them.
EVENTO = T.StructType([
    T.StructField("id_consumo", T.LongType()),
    T.StructField("id_reserva", T.LongType()),
    T.StructField("id_huesped", T.LongType()),
    T.StructField("id_servicio", T.LongType()),
    T.StructField("nombre_servicio", T.StringType()),
    T.StructField("precio_aplicado", T.DoubleType()),
    T.StructField("cantidad", T.IntegerType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

# Stored events: the nine fields plus the arrival time of the file that held them.
EVENTOS_CONSUMO = T.StructType(EVENTO.fields + [T.StructField("llegada", T.TimestampType())])

VENTAS = T.StructType([T.StructField("linea", T.StringType())])

SOLICITUDES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recibido", T.TimestampType()),
    T.StructField("operacion", T.StringType()),
    T.StructField("id_reserva", T.LongType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("id_habitacion", T.LongType()),
    T.StructField("fecha_inicio", T.DateType()),
    T.StructField("fecha_fin", T.DateType()),
    T.StructField("estado", T.StringType()),
    T.StructField("rol", T.StringType()),
    T.StructField("id_servicio", T.LongType()),
    T.StructField("cantidad", T.IntegerType()),
    T.StructField("id_consumo", T.LongType()),
])

BITACORA_OPERACIONES = T.StructType([
    *SOLICITUDES.fields,
    T.StructField("seq_reserva", T.LongType()),
    T.StructField("seq_consumo", T.LongType()),
])

CAMBIOS_CATALOGO = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recibido", T.TimestampType()),
    T.StructField("tabla", T.StringType()),
    T.StructField("accion", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("cuerpo", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "usuarios": USUARIOS,
    "habitaciones": HABITACIONES,
    "servicios": SERVICIOS,
    "reservas": RESERVAS,
    "huesped_reserva": HUESPED_RESERVA,
    "consumo_servicio": CONSUMO_SERVICIO,
    "eventos_consumo": EVENTOS_CONSUMO,
    "ventas": VENTAS,
    "solicitudes": SOLICITUDES,
    "bitacora_operaciones": BITACORA_OPERACIONES,
    "cambios_catalogo": CAMBIOS_CATALOGO,
}

# Primary key of each operational table.
KEYS = {
    "usuarios": "id",
    "habitaciones": "id",
    "servicios": "id",
    "reservas": "id_reserva",
    "huesped_reserva": "id_huesped_reserva",
    "consumo_servicio": "id_consumo",
}

# Allowed values of the enum columns.
ESTADOS_RESERVA = ("activa", "cancelada", "finalizada", "pagada")
ROLES_USUARIO = ("ADMIN", "RECEPCIONISTA", "HUESPED")
ROLES_HUESPED = ("titular", "acompanante")
ESTADOS_HABITACION = ("disponible", "ocupado", "mantenimiento")
DISPONIBILIDAD_SERVICIO = ("disponible", "no disponible")

"""Turn stored charge lines into charge events in the stream's JSON shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import is_live_charge, iso_micros, line_amount


def charges_to_events(consumo: DataFrame) -> DataFrame:
    """One event per live charge line that has a guest row and a quantity.

    ``id_huesped`` is the line's ``id_huesped_reserva``; ``total`` is the exact
    price times quantity as a double; ``timestamp`` is ``fecha_consumo`` in UTC as
    ``yyyy-MM-ddTHH:mm:ss.ffffff`` (NULL without a date).  Event time comes from the
    data, never the clock.
    """
    lines = consumo.filter(is_live_charge("anulado") & F.col("id_huesped_reserva").isNotNull()
                           & F.col("cantidad").isNotNull())
    return lines.select(
        "id_consumo", "id_reserva", F.col("id_huesped_reserva").alias("id_huesped"),
        "id_servicio", "nombre_servicio",
        F.col("precio_aplicado").cast("double").alias("precio_aplicado"), "cantidad",
        line_amount().cast("double").alias("total"),
        iso_micros("fecha_consumo").alias("timestamp"))


REPLAY_CHARGES_AS_EVENTS_SQL = """
SELECT id_consumo, id_reserva, id_huesped_reserva AS id_huesped, id_servicio, nombre_servicio,
       CAST(precio_aplicado AS DOUBLE) AS precio_aplicado, cantidad,
       CAST(precio_aplicado * cantidad AS DOUBLE) AS total,
       strftime(fecha_consumo AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS timestamp
FROM consumo_servicio
WHERE anulado = 0 AND id_huesped_reserva IS NOT NULL AND cantidad IS NOT NULL
"""

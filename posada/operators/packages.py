"""Services that guests buy together, to put together packages and offers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.operators.reports import live_bookings, live_charges
from posada.session import ensure_checkpoint_dir


def service_baskets(consumo: DataFrame, reservas: DataFrame, servicios: DataFrame) -> DataFrame:
    """``id_reserva`` and ``servicios``, the catalog services on the live charge lines of each live booking.

    Repeated lines and quantities don't matter.  Each task reduces its lines to one set per
    booking first, so a booking with very many lines is never gathered.
    """
    catalog = servicios.select(F.col("id").alias("id_servicio"))
    return (live_charges(consumo).select("id_reserva", "id_servicio").join(catalog, "id_servicio", "left_semi")
            .groupBy("id_reserva").agg(F.sort_array(F.collect_set("id_servicio")).alias("servicios"))
            .join(live_bookings(reservas).select("id_reserva"), "id_reserva", "left_semi"))


def service_packages(consumo: DataFrame, reservas: DataFrame, servicios: DataFrame, min_percent: int = 1,
                     min_bookings: int = 5) -> DataFrame:
    """Every set of two or more services that share many bookings.

    A set is listed when at least ``min_percent`` percent of the bookings with services, and
    at least ``min_bookings`` of them, hold all of it, whatever else they hold.  ``reservas``
    counts those bookings exactly; ``soporte`` is their share.
    """
    ensure_checkpoint_dir(consumo.sparkSession)
    baskets = service_baskets(consumo, reservas, servicios).checkpoint()
    n = baskets.count()
    least = max(-(-n * min_percent // 100), min_bookings)
    if least > n:
        return baskets.limit(0).select("servicios", F.lit(0).cast("long").alias("reservas"), F.lit(0.0).alias("soporte"))
    # The miner takes a share and rounds it up to a count; half a booking less is safe from rounding.
    found = FPGrowth(itemsCol="servicios", minSupport=(least - 0.5) / n).fit(baskets).freqItemsets
    return (found.where(F.size("items") > 1)
            .select(F.sort_array("items").alias("servicios"), F.col("freq").alias("reservas"), (F.col("freq") / n).alias("soporte")))


SERVICE_PACKAGES_SQL = """
WITH RECURSIVE bought AS (
  SELECT DISTINCT id_reserva, id_servicio FROM consumo_servicio
  WHERE anulado = 0 AND id_servicio IN (SELECT id FROM servicios)
    AND id_reserva IN (SELECT id_reserva FROM reservas WHERE estado IS NOT NULL AND estado <> 'cancelada')
), baskets AS (
  SELECT count(DISTINCT id_reserva) AS n FROM bought
), packages AS (
  SELECT [id_servicio] AS servicios, id_servicio AS last, list(id_reserva) AS held FROM bought GROUP BY id_servicio
  UNION ALL
  SELECT list_append(p.servicios, b.id_servicio), b.id_servicio, list(b.id_reserva)
  FROM (SELECT servicios, last, unnest(held) AS id_reserva FROM packages) p
  JOIN bought b ON b.id_reserva = p.id_reserva AND b.id_servicio > p.last
  GROUP BY p.servicios, b.id_servicio
  HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT n FROM baskets)
)
SELECT servicios, len(held) AS reservas, len(held) / n AS soporte FROM packages, baskets WHERE len(servicios) > 1
"""

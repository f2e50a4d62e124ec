"""Free and taken nights of rooms, and moves of stays that share a room."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions.expressions import period
from posada.functions.grouped import map_sorted_groups
from posada.operators.admission import overlap_chains
from posada.operators.maintenance import Outcome
from posada.operators.reports import live_bookings
from posada.session import ensure_checkpoint_dir

# The per-group function below runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The nights that the booking tables cover, the last day not included.
PERIOD = (dt.date(2024, 5, 1), dt.date(2026, 8, 1))
#: Stays that began before this day stay where they are.
TODAY = dt.date(2026, 7, 1)
_NO_LIMIT = dt.date(9999, 12, 31)
_SPAN = ["fecha_inicio", "fecha_fin"]


def free_room_periods(habitaciones: DataFrame, reservas: DataFrame, between: tuple[dt.date, dt.date] = PERIOD) -> DataFrame:
    """Each room's longest runs of free nights in the nights ``between`` two days.

    ``desde`` is the first free night and ``hasta`` the day after the last one.  Of stays
    that begin on one day only the longest counts, so a room is never more rows than days.
    """
    first, end = map(F.lit, between)
    rooms = habitaciones.select(F.col("id").alias("id_habitacion")).distinct()
    stays = (live_bookings(reservas)
             .select("id_habitacion", F.greatest("fecha_inicio", first).alias("desde"), F.least("fecha_fin", end).alias("hasta"))
             .where("desde < hasta").groupBy("id_habitacion", "desde").agg(F.max("hasta").alias("hasta"))
             .join(rooms, "id_habitacion", "left_semi"))
    # Each room ends with an empty stay on the last day, so that every run has a stay after it.
    closed = stays.union(rooms.select("id_habitacion", end, end))
    earlier = Window.partitionBy("id_habitacion").orderBy("desde", "hasta").rowsBetween(Window.unboundedPreceding, -1)
    return (closed.select("id_habitacion", F.coalesce(F.max("hasta").over(earlier), first).alias("desde"), F.col("desde").alias("hasta"))
            .where("desde < hasta").withColumn("noches", F.datediff("hasta", "desde").cast("int")))


FREE_ROOM_PERIODS_SQL = """
WITH nights AS (
  SELECT h.id, CAST(d AS DATE) AS night
  FROM (SELECT DISTINCT id FROM habitaciones) h, generate_series(DATE '2024-05-01', DATE '2026-07-31', INTERVAL 1 DAY) s(d)
  WHERE NOT EXISTS (SELECT 1 FROM reservas r WHERE r.id_habitacion = h.id AND r.estado IS NOT NULL AND r.estado <> 'cancelada'
                    AND r.fecha_inicio <= d AND r.fecha_fin > d)
), runs AS (
  SELECT id, night, night - CAST(row_number() OVER (PARTITION BY id ORDER BY night) AS INTEGER) AS run FROM nights
)
SELECT id AS id_habitacion, min(night) AS desde, max(night) + 1 AS hasta, CAST(count(*) AS INTEGER) AS noches
FROM runs GROUP BY id, run
"""


def _first_taken(days: DataFrame, stays: DataFrame) -> DataFrame:
    """Until when a room is free for someone who arrives on a given day.

    ``days`` has ``id_habitacion`` and ``fecha_inicio``.  Adds ``libre_hasta``: a stay from
    that day collides with none of ``stays`` exactly when it ends by then.  Stays of no or
    less than no nights follow the same rule.  Of stays that end together only the earliest
    start counts, so a room is never more rows than days.
    """
    ends = stays.groupBy("id_habitacion", F.col("fecha_fin").alias("dia")).agg(F.min("fecha_inicio").alias("inicio"))
    asked = days.select("id_habitacion", F.col("fecha_inicio").alias("dia")).distinct()
    marked = ends.withColumn("asked", F.lit(False)).union(asked.select("*", F.lit(None).cast("date"), F.lit(True)))
    # Only stays that end after the day can collide; a question comes before those that end on its day.
    later = Window.partitionBy("id_habitacion").orderBy(F.desc("dia"), F.desc("asked")).rowsBetween(Window.unboundedPreceding, 0)
    return (marked.withColumn("libre_hasta", F.coalesce(F.min("inicio").over(later), F.lit(_NO_LIMIT))).where("asked")
            .select("id_habitacion", F.col("dia").alias("fecha_inicio"), "libre_hasta"))


def _keep_in_turn(stays: Iterator[dict]) -> Iterator[dict]:
    """Let each stay keep the room unless it collides with one that does.

    Memory is the earliest start of the kept stays for each day on which one ends.
    """
    kept: dict[int, int] = {}
    for stay in stays:
        start, end = stay["_ini"], stay["_fin"]
        if not any(out > start and begun < end for out, begun in kept.items()):
            kept[end] = min(start, kept.get(end, start))
            yield {"id_reserva": stay["seq"]}


def _with_room_kept(upcoming: DataFrame, settled: DataFrame) -> DataFrame:
    """``id_reserva`` of the upcoming stays that keep their room."""
    free = (upcoming.join(_first_taken(upcoming, settled), ["id_habitacion", "fecha_inicio"]).where("fecha_fin <= libre_hasta")
            .select(F.col("id_reserva").alias("seq"), "id_habitacion", F.unix_date("fecha_inicio").alias("_ini"),
                    F.unix_date("fecha_fin").alias("_fin")))
    return map_sorted_groups(overlap_chains(free), ["id_habitacion", "_island"], [F.col("seq").asc()], _keep_in_turn,
                             T.StructType([T.StructField("id_reserva", T.LongType())]))


def _accepted(offers: DataFrame) -> DataFrame:
    """Of the stays offered to each room, those that fit together, taken by id.

    A room gets at most one offer for each day of arrival.
    """
    offer = F.struct("id_reserva", *_SPAN)
    fits = lambda kept, new: ~F.exists(kept, lambda old: (old["fecha_fin"] > new["fecha_inicio"]) & (old["fecha_inicio"] < new["fecha_fin"]))
    none = F.array().cast("array<struct<id_reserva:bigint,fecha_inicio:date,fecha_fin:date>>")
    chosen = F.aggregate("offers", none, lambda kept, new: F.when(fits(kept, new), F.concat(kept, F.array(new))).otherwise(kept))
    return (offers.groupBy("id_habitacion").agg(F.sort_array(F.collect_list(offer)).alias("offers"))
            .select("id_habitacion", F.inline(chosen)))


def place_stays(waiting: DataFrame, taken: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find rooms for stays until none that is left fits into any room of its type.

    ``waiting`` has ``id_reserva``, ``tipo`` and the stay's days, ``taken`` the stays that
    rooms already hold, ``rooms`` each room's ``id_habitacion`` and ``tipo``.  Returns the
    placed stays with their room.

    In each round the stays that arrive on one day are offered to different rooms of their
    type, the longest to those free for longest, and each room takes what fits together.
    Rooms only fill up, so a stay that fits nowhere now never will, and leaves the search.
    The longest stay of each day always gets an offer and each room takes at least one, so
    the search ends.  A common type is spread over days of arrival and over rooms; no task
    sees more than the rooms of one type that are free on one day.
    """
    ensure_checkpoint_dir(waiting.sparkSession)
    day = ["tipo", "fecha_inicio"]
    placed = waiting.limit(0).select(F.lit(None).cast("long").alias("id_habitacion"), "id_reserva", *_SPAN)
    while True:
        free = (_first_taken(rooms.join(waiting.select(*day).distinct(), "tipo"), taken.union(placed.select(taken.columns)))
                .join(rooms, "id_habitacion").checkpoint())
        longest = free.groupBy(*day).agg(F.max("libre_hasta").alias("libre_hasta"))
        waiting = waiting.join(longest, day).where("fecha_fin <= libre_hasta").drop("libre_hasta").checkpoint()
        if waiting.isEmpty():
            return placed
        needed = waiting.groupBy(*day).agg(F.max("fecha_fin").alias("longest"), F.min("fecha_fin").alias("shortest"))
        # Rooms that are free for all stays of the day come in any order, or all days would want the same ones.
        for_all = F.when(F.col("libre_hasta") >= F.col("longest"), F.xxhash64("id_habitacion", "fecha_inicio"))
        by_room = Window.partitionBy(*day).orderBy(for_all.desc_nulls_last(), F.desc("libre_hasta"), "id_habitacion")
        by_stay = Window.partitionBy(*day).orderBy(F.desc("fecha_fin"), "id_reserva")
        open_rooms = free.join(needed, day).where("libre_hasta >= shortest").withColumn("turn", F.row_number().over(by_room))
        offers = (waiting.withColumn("turn", F.row_number().over(by_stay)).join(open_rooms, [*day, "turn"])
                  .where("fecha_fin <= libre_hasta"))
        placed = placed.union(_accepted(offers).select(placed.columns)).checkpoint()
        waiting = waiting.join(placed, "id_reserva", "left_anti")


def relocate_double_bookings(reservas: DataFrame, habitaciones: DataFrame, today: dt.date = TODAY) -> Outcome:
    """Move upcoming stays that collide with another stay in their room to a free room of the same type.

    Stays from before ``today`` keep their room.  Of the others, taken by id, each keeps its
    room unless it collides with one that does; the rest move.  Rows are the stays that lose
    their room, with ``habitacion_nueva`` NULL where every room of the type is taken; those
    are rejected as 'sin_habitacion_libre'.  Stays in unknown rooms are left alone.
    """
    ensure_checkpoint_dir(reservas.sparkSession)
    live = live_bookings(reservas).select("id_reserva", "id_habitacion", *_SPAN)
    upcoming = live.where(F.col("fecha_inicio") >= F.lit(today))
    # An earlier stay that ends by today can't collide with a later one.
    settled = live.where((F.col("fecha_inicio") < F.lit(today)) & (F.col("fecha_fin") > F.lit(today)))
    kept = _with_room_kept(upcoming, settled).checkpoint()
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "tipo").dropDuplicates(["id_habitacion"])
    moving = upcoming.join(kept, "id_reserva", "left_anti").join(rooms, "id_habitacion").checkpoint()
    taken = settled.union(upcoming.join(kept, "id_reserva", "left_semi").select(settled.columns)).drop("id_reserva").checkpoint()
    placed = place_stays(moving.drop("id_habitacion"), taken, rooms)
    moves = placed.select("id_reserva", F.col("id_habitacion").alias("habitacion_nueva"))
    result = moving.select("id_reserva", "id_habitacion").join(moves, "id_reserva", "left").checkpoint()
    room = F.coalesce("habitacion_nueva", "id_habitacion").alias("id_habitacion")
    after = reservas.join(moves, "id_reserva", "left").select(*[room if c == "id_habitacion" else c for c in reservas.columns])
    unplaced = result.where("habitacion_nueva IS NULL").select("id_reserva", "id_habitacion", F.lit("sin_habitacion_libre").alias("motivo"))
    return Outcome(result=result, tables={"reservas": after}, rejected=unplaced)


def peak_rooms_in_use(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """The busiest night of each room type and month.

    Overlapping stays use their room once: each counts only from where earlier ones end.
    Rooms in use are summed over arrivals and departures, a row per type and day, so no stay
    is spread over its nights.
    """
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "tipo").distinct()
    stays = (live_bookings(reservas).where("fecha_inicio < fecha_fin")
             .groupBy("id_habitacion", F.col("fecha_inicio").alias("desde")).agg(F.max("fecha_fin").alias("hasta")))
    earlier = Window.partitionBy("id_habitacion").orderBy("desde").rowsBetween(Window.unboundedPreceding, -1)
    used = (stays.select("id_habitacion", "hasta", F.greatest("desde", F.max("hasta").over(earlier)).alias("desde"))
            .where("desde < hasta").join(rooms, "id_habitacion"))
    months = F.explode(F.sequence(F.trunc("desde", "month"), F.trunc(F.date_sub("hasta", 1), "month"), F.expr("interval 1 month")))
    change = lambda day, by: F.struct(day.alias("fecha"), F.lit(by).alias("by"))
    changes = (used.withColumn("month", months)
               .select("tipo", "month", F.inline(F.array(change(F.greatest("desde", "month"), 1), change(F.col("hasta"), -1))))
               .where(F.col("fecha") < F.add_months("month", 1))
               .groupBy("tipo", "month", "fecha").agg(F.sum("by").alias("by")))
    in_use = F.sum("by").over(Window.partitionBy("tipo", "month").orderBy("fecha"))
    busiest = (changes.withColumn("in_use", in_use).groupBy("tipo", "month")
               .agg(F.max(F.struct("in_use", (-F.unix_date("fecha")).alias("day"))).alias("peak")))
    return (busiest.join(rooms.groupBy("tipo").agg(F.count("*").alias("habitaciones_tipo")), "tipo")
            .select(*period("month"), "tipo", "habitaciones_tipo", F.col("peak.in_use").alias("maximo_en_uso"),
                    F.date_from_unix_date(-F.col("peak.day")).alias("fecha")))


PEAK_ROOMS_IN_USE_SQL = """
WITH rooms AS (
  SELECT DISTINCT id, tipo FROM habitaciones
), nights AS (
  SELECT DISTINCT h.id, h.tipo, CAST(unnest(generate_series(r.fecha_inicio, r.fecha_fin - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM reservas r JOIN rooms h ON h.id = r.id_habitacion
  WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada' AND r.fecha_inicio < r.fecha_fin
), used AS (
  SELECT tipo, night, count(*) AS n FROM nights GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tipo, date_trunc('month', night) ORDER BY n DESC, night) AS place FROM used
)
SELECT CAST(year(night) AS INTEGER) AS anio, CAST(month(night) AS INTEGER) AS mes, tipo,
       (SELECT count(*) FROM rooms h WHERE h.tipo = ranked.tipo) AS habitaciones_tipo, n AS maximo_en_uso, night AS fecha
FROM ranked WHERE place = 1
"""

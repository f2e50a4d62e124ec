"""Admission of booking requests in arrival order.

Each create request is checked against stored live bookings *and* against every
request admitted before it.  The second check is order dependent: for one free
room, [1,5), [4,8), [7,10) admits the first and third, which no self-join can
decide.  The plan:

1. row checks (dates present and ordered, user and room exist) with joins;
2. collisions with stored live bookings by the bucketed interval join;
3. the survivors of each room are cut into *islands*: maximal runs of requests
   whose date ranges chain into each other when sorted by check-in.  Requests in
   different islands never overlap, so each island is decided alone: a greedy
   pass in ``seq`` order (``map_sorted_groups``).  Memory is bounded by one island,
   not one room or the whole log.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions.expressions import is_live_booking
from posada.functions.grouped import map_sorted_groups
from posada.functions.intervals import overlap_join
from posada.functions.numbering import running_max
from posada.operators.maintenance import (
    Outcome,
    first_failure,
    keys_named,
    next_id,
    requests_of,
    with_flag,
)
from posada.sources.schemas import MONEY

# The per-group functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ISLAND_RESULT = T.StructType([T.StructField("seq", T.LongType()),
                               T.StructField("_admitted", T.BooleanType())])


def _greedy_island(rows: Iterator[dict]) -> Iterator[dict]:
    """Admit requests of one island in ``seq`` order unless they overlap an admitted one.

    Rows arrive sorted by ``seq``.  Admitted stays never overlap each other, so
    they are kept sorted by check-in, a new stay only has to be compared with its
    two neighbours, and the state is bounded by the calendar, not the request count.
    """
    starts: list[int] = []
    ends: list[int] = []
    for r in rows:
        s, e = r["_ini"], r["_fin"]
        i = bisect.bisect_left(starts, s)
        clash = (i > 0 and ends[i - 1] > s) or (i < len(starts) and starts[i] < e)
        if not clash:
            starts.insert(i, s)
            ends.insert(i, e)
        yield {"seq": r["seq"], "_admitted": not clash}


def decide_islands(free: DataFrame) -> DataFrame:
    """``seq`` and ``_admitted`` of requests (``seq``, ``id_habitacion``, ``_ini``, ``_fin``)."""
    return map_sorted_groups(overlap_chains(free), ["id_habitacion", "_island"], [F.col("seq").asc()],
                             _greedy_island, _ISLAND_RESULT)


def overlap_chains(candidates: DataFrame) -> DataFrame:
    """Add ``_island``: the ``seq`` of the first request of each chain of overlapping requests.

    Sorted by check-in, a request starts a new chain when it begins at or after the
    latest check-out of every earlier request of its room.  Both running maxima are
    computed with ``running_max``, so a room with a large share of the requests is
    spread over many tasks.
    """
    order = [F.col("_ini").asc(), F.col("seq").asc()]
    prior = running_max(candidates, F.col("_fin"), order, ["id_habitacion"], "_prior_fin")
    starts = F.col("_prior_fin").isNull() | (F.col("_ini") >= F.col("_prior_fin"))
    marked = prior.withColumn("_start", F.when(starts, F.struct("_ini", "seq")))
    chained = running_max(marked, F.col("_start"), order, ["id_habitacion"], "_chain",
                          inclusive=True)
    return chained.withColumn("_island", F.col("_chain.seq")).drop("_prior_fin", "_start",
                                                                   "_chain")


def decide_requests(solicitudes: DataFrame, stays: DataFrame, usuarios: DataFrame, habitaciones: DataFrame,
                    base: DataFrame) -> DataFrame:
    """Decide the create requests among ``solicitudes`` in ``seq`` order.

    ``stays`` are the live stays already booked (``id_habitacion``, ``fecha_inicio``,
    ``fecha_fin``) and ``base`` the row with the id that new bookings count on from.
    Returns each request with ``aceptada``, ``motivo`` and, if admitted, ``id_reserva`` and
    its price ``_total``.
    """
    req = requests_of(solicitudes, "crear_reserva").select(
        "seq", "recibido", "id_cliente", "id_habitacion", "fecha_inicio", "fecha_fin")
    req = with_flag(req, "id_cliente", usuarios, "id", "_user", big_keys=True)
    rooms = keys_named(habitaciones, "id", req, "id_habitacion").select(
        F.col("id").alias("_room_id"), F.col("precio").alias("_precio"))
    req = req.join(rooms, req["id_habitacion"] == rooms["_room_id"], "left")
    row_motivo = first_failure(
        (F.col("fecha_inicio").isNull() | F.col("fecha_fin").isNull(), "fechas_faltantes"),
        (F.col("fecha_inicio") >= F.col("fecha_fin"), "fechas_invalidas"),
        (~F.col("_user"), "usuario_inexistente"),
        (F.col("_room_id").isNull(), "habitacion_inexistente"))
    req = req.withColumn("_row_motivo", row_motivo)

    candidates = req.filter(F.col("_row_motivo").isNull()).select(
        "seq", "id_habitacion", F.col("fecha_inicio").alias("r_inicio"),
        F.col("fecha_fin").alias("r_fin"))
    stored = stays.select("id_habitacion", F.col("fecha_inicio").alias("b_inicio"),
                          F.col("fecha_fin").alias("b_fin"))
    blocked = (overlap_join(candidates, stored, "id_habitacion", ("r_inicio", "r_fin"),
                            ("b_inicio", "b_fin"))
               .select("seq").distinct())
    free = (candidates.join(blocked, "seq", "left_anti")
            .select("seq", "id_habitacion", F.unix_date("r_inicio").alias("_ini"),
                    F.unix_date("r_fin").alias("_fin")))
    decided = decide_islands(free)

    out = (req.join(decided, "seq", "left").crossJoin(F.broadcast(base))
           .withColumn("motivo", F.coalesce(
               F.col("_row_motivo"),
               F.when(~F.coalesce(F.col("_admitted"), F.lit(False)), F.lit("conflicto"))))
           .withColumn("aceptada", F.col("motivo").isNull()))
    acc = F.col("aceptada")
    price = F.datediff("fecha_fin", "fecha_inicio") * F.col("_precio")
    return out.select("seq", "recibido", "id_cliente", "id_habitacion", "fecha_inicio",
                      "fecha_fin", "aceptada", "motivo",
                      F.when(acc, F.col("_base") + F.col("seq")).alias("id_reserva"),
                      F.when(acc, price).alias("_total"))


def answers(decided: DataFrame) -> DataFrame:
    """What the person who asked is told: whether the request was admitted, or why not, and the price."""
    return decided.select("seq", "aceptada", "motivo", "id_reserva", F.col("_total").cast("double").alias("precio_total"))


def admitted_bookings(decided: DataFrame) -> DataFrame:
    """The admitted requests as rows of the bookings table."""
    return decided.filter("aceptada").select(
        "id_reserva", "id_cliente", "id_habitacion", "fecha_inicio", "fecha_fin",
        F.lit("activa").alias("estado"), F.col("recibido").alias("fecha_creacion"),
        F.col("_total").cast(MONEY).alias("precio_total"))


def admit_reservations(solicitudes: DataFrame, reservas: DataFrame, usuarios: DataFrame,
                       habitaciones: DataFrame, huesped_reserva: DataFrame) -> Outcome:
    """Admit create requests in ``seq`` order and price the admitted stays.

    ``motivo`` is the first failing check: 'fechas_faltantes', 'fechas_invalidas'
    (start not before end), 'usuario_inexistente', 'habitacion_inexistente',
    'conflicto' (overlaps a stored booking whose status is not NULL and not exactly
    'cancelada', or an earlier admitted request).  Admitted requests get
    ``id_reserva = max(existing) + seq`` and ``precio_total`` = nights times the
    room's current price; the new snapshots add them as 'activa' with a 'titular'
    guest row each.  Room status and capacity are not checked.
    """
    out = decide_requests(solicitudes, reservas.filter(is_live_booking("estado")), usuarios, habitaciones,
                          next_id(reservas, "id_reserva"))
    guest_base = next_id(huesped_reserva, "id_huesped_reserva")
    holders = out.filter("aceptada").crossJoin(F.broadcast(guest_base)).select(
        (F.col("_base") + F.col("seq")).alias("id_huesped_reserva"), "id_reserva", "id_cliente",
        F.lit("titular").alias("rol"))
    return Outcome(
        result=answers(out),
        tables={"reservas": reservas.unionByName(admitted_bookings(out)),
                "huesped_reserva": huesped_reserva.unionByName(holders)},
        rejected=out.filter(~F.col("aceptada")).select(
            "seq", "id_cliente", "id_habitacion", "fecha_inicio", "fecha_fin", "motivo"))


# Walks the candidates in seq order, carrying the stays admitted so far.
ADMIT_RESERVATIONS_SQL = """WITH RECURSIVE
checked AS (
  SELECT q.seq, q.id_habitacion AS room, q.fecha_inicio AS ini, q.fecha_fin AS fin, h.precio,
    CASE WHEN q.fecha_inicio IS NULL OR q.fecha_fin IS NULL THEN 'fechas_faltantes'
         WHEN q.fecha_inicio >= q.fecha_fin THEN 'fechas_invalidas'
         WHEN q.id_cliente IS NULL OR q.id_cliente NOT IN (SELECT id FROM usuarios)
           THEN 'usuario_inexistente'
         WHEN h.id IS NULL THEN 'habitacion_inexistente'
         WHEN EXISTS (SELECT 1 FROM reservas r WHERE r.id_habitacion = q.id_habitacion
                      AND r.estado IS NOT NULL AND r.estado <> 'cancelada'
                      AND r.fecha_inicio < q.fecha_fin AND r.fecha_fin > q.fecha_inicio)
           THEN 'conflicto' END AS m
  FROM solicitudes q LEFT JOIN habitaciones h ON h.id = q.id_habitacion
  WHERE q.operacion = 'crear_reserva'
),
cand AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM checked WHERE m IS NULL),
walk AS (
  SELECT CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BOOLEAN) AS ok,
         CAST([] AS STRUCT(room BIGINT, ini DATE, fin DATE)[]) AS acc
  UNION ALL
  SELECT c.rn, c.seq,
         len(list_filter(w.acc, lambda x: x.room = c.room AND x.ini < c.fin AND x.fin > c.ini)) = 0,
         CASE WHEN len(list_filter(w.acc, lambda x: x.room = c.room AND x.ini < c.fin
                                                 AND x.fin > c.ini)) = 0
              THEN list_append(w.acc, {'room': c.room, 'ini': c.ini, 'fin': c.fin})
              ELSE w.acc END
  FROM walk w JOIN cand c ON c.rn = w.rn + 1
)
SELECT k.seq, k.m IS NULL AND w.ok AS aceptada,
       CASE WHEN k.m IS NOT NULL THEN k.m WHEN w.ok THEN NULL ELSE 'conflicto' END AS motivo,
       CASE WHEN k.m IS NULL AND w.ok THEN (SELECT max(id_reserva) FROM reservas) + k.seq END
         AS id_reserva,
       CASE WHEN k.m IS NULL AND w.ok THEN CAST((k.fin - k.ini) * k.precio AS DOUBLE) END
         AS precio_total
FROM checked k LEFT JOIN walk w ON w.seq = k.seq
"""

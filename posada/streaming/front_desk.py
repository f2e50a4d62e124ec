"""Live front desk: booking requests answered as they arrive, with a calendar of every room.

The calendar is what one micro-batch leaves to the next (``posada.streaming.folding``).  It is
made from the stored bookings once, and after that only the calendar is read.  Requests must
reach the stream in ``seq`` order; how many come together, and stops in between, make no
difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.operators.admission import admitted_bookings, answers, decide_requests
from posada.operators.maintenance import next_id
from posada.operators.reports import live_bookings
from posada.streaming.folding import Folded

CALENDAR = T.StructType([T.StructField("id_habitacion", T.LongType()), T.StructField("fecha_fin", T.DateType()),
                         T.StructField("fecha_inicio", T.DateType())])
ANSWERS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("aceptada", T.BooleanType()), T.StructField("motivo", T.StringType()),
    T.StructField("id_reserva", T.LongType()), T.StructField("precio_total", T.DoubleType())])


def calendar(stays: DataFrame) -> DataFrame:
    """The stays that decide whether a room is free, at most one for each day on which one ends.

    Of stays that end together, a new one collides with any exactly when it collides with the
    one that begins first.  So a room never has more rows than days, however often it is booked.
    """
    return stays.groupBy("id_habitacion", "fecha_fin").agg(F.min("fecha_inicio").alias("fecha_inicio"))


def admit_arrivals(reservas: DataFrame, usuarios: DataFrame, habitaciones: DataFrame) -> Callable[[DataFrame, DataFrame], Folded]:
    """How to answer newly arrived requests, given the tables as stored when the stream first started.

    Final rows are ``respuestas``, one for each create request, and ``reservas``, the new
    bookings.  The rules are those of ``admit_reservations``.
    """
    base = next_id(reservas, "id_reserva")

    def fold(requests: DataFrame, state: DataFrame) -> Folded:
        # An empty calendar is also right to make anew: then no stay has been stored or admitted.
        taken = calendar(live_bookings(reservas)) if state.isEmpty() else state
        decided = decide_requests(requests, taken, usuarios, habitaciones, base).checkpoint()
        new = admitted_bookings(decided)
        after = calendar(taken.select(CALENDAR.names).union(new.select(CALENDAR.names)))
        return Folded(after, {"respuestas": answers(decided), "reservas": new})

    return fold

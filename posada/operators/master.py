"""Ingest check of the master tables: users, rooms, services and the people on bookings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.operators.catalog import UNIQUE, unique_key
from posada.operators.maintenance import Outcome, validate_rows, with_repeats, without_helpers
from posada.sources.schemas import DISPONIBILIDAD_SERVICIO, ESTADOS_HABITACION, ROLES_HUESPED, ROLES_USUARIO


class Checked(NamedTuple):
    """What a table's rows must look like: ``choice`` may hold ``allowed`` values only."""

    key: str
    defaults: dict[str, int | str]
    optional: tuple[str, ...]
    choice: str
    allowed: tuple[str, ...]


MASTER_TABLES = {
    "usuarios": Checked("id", {"activo": 1}, ("password", "fecha_registro"), "rol", ROLES_USUARIO),
    "habitaciones": Checked("id", {"estado": "disponible"}, (), "estado", ESTADOS_HABITACION),
    "servicios": Checked("id", {"disponibilidad": "disponible"}, ("descripcion",), "disponibilidad", DISPONIBILIDAD_SERVICIO),
    "huesped_reserva": Checked("id_huesped_reserva", {"rol": "acompanante"}, (), "rol", ROLES_HUESPED),
}


def _validate(rows: DataFrame, name: str) -> Outcome:
    table = MASTER_TABLES[name]
    filled = rows.withColumns({c: F.coalesce(c, F.lit(value)) for c, value in table.defaults.items()})
    null = F.greatest(*[F.isnull(c) for c in rows.columns if c not in table.optional])
    invalid = ~F.col(table.choice).isin(*table.allowed)
    # Only a row that is otherwise valid keeps a value from later ones.
    uniques = UNIQUE.get(name, [])
    for c in uniques:
        filled = with_repeats(filled, table.key, f"_again_{c}", F.when(~null & ~invalid, unique_key(c, c)))
    rules = [(null, "campo_nulo"), (invalid, "valor_invalido"), *[(F.col(f"_again_{c}"), "duplicado") for c in uniques]]
    return without_helpers(validate_rows(filled, rules, table.key, name), *[f"_again_{c}" for c in uniques])


def validate_master_tables(tables: dict[str, DataFrame]) -> Outcome:
    """Fill defaults in the four master tables and check every row.

    ``motivo`` is the first that holds: 'campo_nulo', 'valor_invalido' (a role or state
    outside the known ones), 'duplicado' (an otherwise valid row with a smaller id has the
    same username, address or room number, case and accents aside).  Valid rows are in
    ``tables`` under the table's name, the others with their ``motivo`` under
    ``{table}_cuarentena``.
    """
    outcomes = {name: _validate(tables[name], name) for name in MASTER_TABLES}
    result = None
    for name, outcome in outcomes.items():
        rows = outcome.result.select(F.lit(name).alias("tabla"), F.col(MASTER_TABLES[name].key).alias("id"), "valido", "motivo")
        result = result.union(rows) if result else rows
    return Outcome(result=result, tables={n: t for outcome in outcomes.values() for n, t in outcome.tables.items()})


VALIDATE_MASTER_TABLES_SQL = """
WITH checked AS (
  SELECT 'usuarios' AS tabla, id, lower(strip_accents(username)) AS a, lower(strip_accents(email)) AS b,
         CASE WHEN id IS NULL OR username IS NULL OR email IS NULL OR nombre_completo IS NULL OR rol IS NULL THEN 'campo_nulo'
              WHEN rol NOT IN ('ADMIN', 'RECEPCIONISTA', 'HUESPED') THEN 'valor_invalido' END AS motivo
  FROM usuarios
  UNION ALL
  SELECT 'habitaciones', id, CAST(numero_habitacion AS VARCHAR), NULL,
         CASE WHEN id IS NULL OR numero_habitacion IS NULL OR piso IS NULL OR tipo IS NULL OR capacidad IS NULL OR precio IS NULL THEN 'campo_nulo'
              WHEN coalesce(estado, 'disponible') NOT IN ('disponible', 'ocupado', 'mantenimiento') THEN 'valor_invalido' END
  FROM habitaciones
  UNION ALL
  SELECT 'servicios', id, NULL, NULL,
         CASE WHEN id IS NULL OR nombre IS NULL OR precio IS NULL THEN 'campo_nulo'
              WHEN coalesce(disponibilidad, 'disponible') NOT IN ('disponible', 'no disponible') THEN 'valor_invalido' END
  FROM servicios
  UNION ALL
  SELECT 'huesped_reserva', id_huesped_reserva, NULL, NULL,
         CASE WHEN id_huesped_reserva IS NULL OR id_reserva IS NULL OR id_cliente IS NULL THEN 'campo_nulo'
              WHEN coalesce(rol, 'acompanante') NOT IN ('titular', 'acompanante') THEN 'valor_invalido' END
  FROM huesped_reserva
), firsts AS (
  SELECT *, min(CASE WHEN motivo IS NULL THEN id END) OVER (PARTITION BY tabla, a) AS first_a,
         min(CASE WHEN motivo IS NULL THEN id END) OVER (PARTITION BY tabla, b) AS first_b
  FROM checked
), judged AS (
  SELECT tabla, id, coalesce(motivo, CASE WHEN (a IS NOT NULL AND id > first_a) OR (b IS NOT NULL AND id > first_b) THEN 'duplicado' END) AS motivo
  FROM firsts
)
SELECT tabla, id, motivo IS NULL AS valido, motivo FROM judged
"""

"""Inserts, updates and deletes of users, rooms and services from the catalog edit log.

Each request names a table (``tabla``), an action (``accion``), a row ``id`` and a JSON
body (``cuerpo``) with that table's editable columns.  Bodies are parsed with
``try_parse_json``; a body that is not a JSON object is rejected.  Uniqueness
follows the source databases: usernames and emails compare ignoring case and
accents (the ``UNICODE_CI_AI`` collation), room numbers exactly; services have no
unique column.

Inserts and updates depend on the order of requests (a value taken by an earlier
accepted request blocks a later one).  Requests that share rows or values, directly or
through others, form a group, and each group is decided in one streamed pass in ``seq``
order.  Finding the groups takes few rounds even for long chains of requests.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions.components import connected_components
from posada.functions.expressions import col
from posada.functions.grouped import map_sorted_groups
from posada.operators.maintenance import (
    Outcome,
    first_failure,
    next_id,
    validate_rows,
    with_flag,
    with_repeats,
    without_helpers,
)
from posada.session import ensure_checkpoint_dir
from posada.sources.schemas import (
    DISPONIBILIDAD_SERVICIO,
    ESTADOS_HABITACION,
    ROLES_USUARIO,
)

# The per-group function below runs in Python workers; ship it by value so the workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Editable body fields per table: (name, type, required on insert, required on update).
FIELDS = {
    "usuarios": [("username", "string", True, True), ("password", "string", True, False),
                 ("email", "string", True, True), ("nombre_completo", "string", True, True),
                 ("rol", "string", True, True), ("activo", "int", False, False)],
    "habitaciones": [("numero_habitacion", "int", True, True), ("piso", "int", True, True),
                     ("tipo", "string", True, True), ("capacidad", "int", True, True),
                     ("precio", "decimal(10,2)", True, True), ("estado", "string", False, False)],
    "servicios": [("nombre", "string", True, True), ("descripcion", "string", False, False),
                  ("precio", "decimal(10,2)", True, True),
                  ("disponibilidad", "string", False, False)],
}
# Columns an update overwrites (the password is never changed by an update).
UPDATED = {
    "usuarios": ["username", "email", "nombre_completo", "rol", "activo"],
    "habitaciones": ["numero_habitacion", "piso", "tipo", "capacidad", "precio", "estado"],
    "servicios": ["nombre", "descripcion", "precio", "disponibilidad"],
}
# Unique columns per table and how they compare.
UNIQUE = {"usuarios": ["username", "email"], "habitaciones": ["numero_habitacion"],
          "servicios": []}
COLLATED = {"username", "email"}


def unique_key(c: str | Column, name: str) -> Column:
    """Comparison key of a unique column: case- and accent-insensitive for text."""
    return F.collate(col(c), "UNICODE_CI_AI") if name in COLLATED else col(c)


def parse_body(requests: DataFrame, tabla: str) -> DataFrame:
    """Add ``_json_ok`` and one typed column per editable field of ``tabla``.

    A field that is absent, JSON null or of the wrong type reads as NULL.
    """
    v = F.expr("try_parse_json(cuerpo)")
    parsed = requests.withColumn("_v", v)
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumn("_json_ok", is_object)
    for name, dtype, _, _ in FIELDS[tabla]:
        parsed = parsed.withColumn(name, F.expr(f"try_variant_get(_v, '$.{name}', '{dtype}')"))
    return parsed.drop("_v")


def _invalid_value(tabla: str) -> Column:
    if tabla == "usuarios":
        return F.col("rol").isNull() | ~F.col("rol").isin(*ROLES_USUARIO)
    if tabla == "habitaciones":
        return F.col("estado").isNotNull() & ~F.col("estado").isin(*ESTADOS_HABITACION)
    return F.col("disponibilidad").isNotNull() & ~F.col("disponibilidad").isin(
        *DISPONIBILIDAD_SERVICIO)


def _missing(tabla: str, on_update: bool) -> Column:
    cond = F.lit(False)
    for name, _, req_insert, req_update in FIELDS[tabla]:
        if (req_update if on_update else req_insert):
            cond = cond | F.col(name).isNull()
    return cond


def validate_catalog(rows: DataFrame, tabla: str) -> Outcome:
    """Ingest check of users, rooms or services: required fields, allowed values, unique columns.

    Of rows that share a unique value, the one with the smallest id is valid; names and
    addresses are compared without regard to case and accents.
    """
    rules = [(_missing(tabla, on_update=False), "campo_faltante"), (_invalid_value(tabla), "valor_invalido")]
    helpers = [f"_again_{name}" for name in UNIQUE[tabla]]
    for name, again in zip(UNIQUE[tabla], helpers):
        rows = with_repeats(rows, "id", again, unique_key(name, name))
        rules.append((F.col(again), f"{name}_repetido"))
    return without_helpers(validate_rows(rows, rules, "id", tabla), *helpers)


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _settle_claims(rows: Iterator[dict]) -> Iterator[dict]:
    """Accept requests in order unless another row holds one of the values they ask for.

    Stored rows come first, without a ``seq``.  An accepted request replaces all values of
    its row.
    """
    holders: dict[tuple[int, int], set[int]] = {}
    held: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        seq, row = r["seq"], r["row"]
        asked = [(k, v) for k, v in enumerate(r["values"]) if v is not None]
        if seq is not None:
            if any(holders.get(value, set()) - {row} for value in asked):
                continue
            for value in held.pop(row, []):
                holders[value].discard(row)
            yield {"seq": seq}
        for value in asked:
            holders.setdefault(value, set()).add(row)
            held.setdefault(row, []).append(value)


def _accepted_claims(claims: DataFrame, keys: list[str], stored: DataFrame | None = None) -> DataFrame:
    """``seq`` of the requests accepted when each takes its key values in ``seq`` order.

    ``claims`` has ``seq``, ``row`` (the smallest ``seq`` that edits the same row) and the
    keys; ``stored`` has ``row`` and the keys those rows start with.  A request is accepted
    unless another row holds one of its values at that moment; NULL values never clash.
    """
    rows = claims.select("seq", "row", *keys)
    if stored is not None:
        rows = rows.unionByName(stored.select(F.lit(None).cast("long").alias("seq"), "row", *keys))
    # The first request for a value stands for it; values nobody asks for cannot clash.
    for k in keys:
        firsts = (claims.filter(F.col(k).isNotNull()).groupBy(k)
                  .agg(F.min("seq").alias(f"_first{k}")))
        rows = rows.join(firsts, k, "left")
    rows = _checkpoint(rows.select("seq", "row", F.array(*[f"_first{k}" for k in keys]).alias("values")))
    links = rows.select("row", F.explode("values").alias("value")).filter(F.col("value").isNotNull())
    groups = connected_components(links.distinct())
    rows = (rows.join(groups, rows["row"] == groups["node"], "left")
            .select("seq", "row", "values", F.coalesce("root", "row").alias("_group")))
    return map_sorted_groups(rows, ["_group"], [F.col("seq").asc_nulls_first()], _settle_claims,
                             T.StructType([T.StructField("seq", T.LongType())]))


def _without_taken(claims: DataFrame, table: DataFrame, uniques: list[str]) -> DataFrame:
    """The claims none of whose values belongs to a row of ``table``."""
    for u in uniques:
        key = f"_k_{u}"
        wanted = claims.select(key).filter(F.col(key).isNotNull()).distinct()
        taken = table.select(unique_key(u, u).alias(key)).join(wanted, key, "left_semi").distinct()
        claims = claims.join(taken, key, "left_anti")
    return claims


def _reject_others(req: DataFrame, accepted: DataFrame) -> DataFrame:
    """Give valid requests that were not accepted their ``_motivo``."""
    return (req.join(accepted.withColumn("_acc", F.lit(True)), "seq", "left")
            .withColumn("_motivo", F.coalesce(
                F.col("_motivo"), F.when(F.col("_acc").isNull(), F.lit("duplicado")))))


def insert_rows(cambios: DataFrame, tabla: str, table: DataFrame, key: str = "id") -> Outcome:
    """Insert the rows of one table from the edit log, in ``seq`` order.

    ``motivo``: 'json_invalido', 'campo_faltante', 'valor_invalido' or 'duplicado'
    (a unique value equal to an existing row's or an earlier accepted insert's).
    Accepted rows get ``id = max(existing) + seq``; absent optional fields are NULL,
    a new user is active and registered at the request's ``recibido``.
    """
    req = parse_body(cambios.filter((F.col("tabla") == tabla) & (F.col("accion") == "insertar")),
                     tabla)
    motivo = first_failure((~F.col("_json_ok"), "json_invalido"),
                           (_missing(tabla, False), "campo_faltante"),
                           (_invalid_value(tabla), "valor_invalido"))
    req = req.withColumn("_motivo", motivo)
    uniques = UNIQUE[tabla]
    if uniques:
        claims = req.filter(F.col("_motivo").isNull()).select(
            "seq", F.col("seq").alias("row"), *[unique_key(u, u).alias(f"_k_{u}") for u in uniques])
        claims = _without_taken(claims, table, uniques)
        req = _reject_others(req, _accepted_claims(claims, [f"_k_{u}" for u in uniques]))
    base = next_id(table, key)
    decided = (req.crossJoin(F.broadcast(base))
               .withColumn("aceptada", F.col("_motivo").isNull())
               .withColumn("motivo", F.col("_motivo"))
               .withColumn("new_id", F.when(F.col("aceptada"), F.col("_base") + F.col("seq"))))
    extra = {"activo": F.lit(1), "fecha_registro": F.col("recibido")} if tabla == "usuarios" else {}
    new_rows = decided.filter("aceptada").select(*[
        F.col("new_id").alias(c) if c == key
        else extra[c].cast(table.schema[c].dataType).alias(c) if c in extra
        else F.col(c).cast(table.schema[c].dataType).alias(c) if c in decided.columns
        else F.lit(None).cast(table.schema[c].dataType).alias(c)
        for c in table.columns])
    return Outcome(
        result=decided.select("seq", "tabla", "aceptada", "motivo", F.col("new_id").alias("id")),
        tables={tabla: table.unionByName(new_rows)},
        rejected=decided.filter(~F.col("aceptada")).select("seq", "tabla", "cuerpo", "motivo"))


def insert_catalog_rows(cambios: DataFrame, usuarios: DataFrame, habitaciones: DataFrame,
                        servicios: DataFrame) -> Outcome:
    """Inserts for all three tables; the result has one row per insert request."""
    parts = [insert_rows(cambios, "usuarios", usuarios),
             insert_rows(cambios, "habitaciones", habitaciones),
             insert_rows(cambios, "servicios", servicios)]
    return _merge(parts)


def _merge(parts: list[Outcome]) -> Outcome:
    result = parts[0].result
    rejected = parts[0].rejected
    tables = dict(parts[0].tables)
    for p in parts[1:]:
        result = result.unionByName(p.result)
        if p.rejected is not None:
            rejected = p.rejected if rejected is None else rejected.unionByName(p.rejected)
        tables.update(p.tables)
    return Outcome(result=result, tables=tables, rejected=rejected)


def update_rows(cambios: DataFrame, tabla: str, table: DataFrame) -> Outcome:
    """Apply updates of one table in ``seq`` order; each overwrites every editable column.

    ``motivo``: 'id_inexistente' (NULL or unknown id: a no-op, never an insert),
    'json_invalido', 'campo_faltante', 'valor_invalido', or 'duplicado' when a
    unique value equals that of another row as it stands after the earlier
    applied updates.  The latest applied update of a row wins; absent optional
    fields become NULL; passwords never change.
    """
    req = cambios.filter((F.col("tabla") == tabla) & (F.col("accion") == "actualizar"))
    req = parse_body(req, tabla)
    req = with_flag(req, "id", table, "id", "_known", big_keys=True)
    motivo = first_failure((~F.col("_known"), "id_inexistente"),
                           (~F.col("_json_ok"), "json_invalido"),
                           (_missing(tabla, True), "campo_faltante"),
                           (_invalid_value(tabla), "valor_invalido"))
    req = _checkpoint(req.withColumn("_motivo", motivo))
    uniques = UNIQUE[tabla]
    valid = req.filter(F.col("_motivo").isNull())
    if uniques:
        keys = [unique_key(u, u).alias(f"_k_{u}") for u in uniques]
        edited = valid.groupBy("id").agg(F.min("seq").alias("row"))
        # Rows that no request edits keep their values, so whoever asks for one is rejected.
        claims = _without_taken(valid.join(edited, "id").select("seq", "row", *keys),
                                table.join(edited, "id", "left_anti"), uniques)
        stored = table.join(edited, "id").select("row", *keys)
        req = _reject_others(req, _accepted_claims(claims, [f"_k_{u}" for u in uniques], stored))
    decided = (req.withColumn("aplicada", F.col("_motivo").isNull())
               .withColumn("motivo", F.col("_motivo")))
    cols = UPDATED[tabla]
    last = (decided.filter("aplicada").groupBy("id")
            .agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_new")))
    edited = table.join(last.withColumn("_hit", F.lit(True)), "id", "left")
    new = edited.select(*[
        F.when(F.col("_hit"), F.col(f"_new.{c}").cast(table.schema[c].dataType))
        .otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in table.columns])
    return Outcome(result=decided.select("seq", "tabla", "id", "aplicada", "motivo"),
                   tables={tabla: new},
                   rejected=decided.filter(~F.col("aplicada")).select("seq", "tabla", "id",
                                                                      "cuerpo", "motivo"))


def update_catalog_rows(cambios: DataFrame, usuarios: DataFrame, habitaciones: DataFrame,
                        servicios: DataFrame) -> Outcome:
    """Updates for all three tables; the result has one row per update request."""
    return _merge([update_rows(cambios, "usuarios", usuarios),
                   update_rows(cambios, "habitaciones", habitaciones),
                   update_rows(cambios, "servicios", servicios)])


def delete_catalog_rows(cambios: DataFrame, usuarios: DataFrame, habitaciones: DataFrame,
                        servicios: DataFrame) -> Outcome:
    """Hard deletes by id, without cascading to bookings, guests or charges.

    Per table: rows deleted (distinct named ids that exist) and requests without
    effect (NULL or unknown id, or an id already named by an earlier request).
    """
    parts, tables = [], {}
    for tabla, table in (("usuarios", usuarios), ("habitaciones", habitaciones),
                         ("servicios", servicios)):
        req = cambios.filter((F.col("tabla") == tabla) & (F.col("accion") == "eliminar"))
        named = req.select("id").filter(F.col("id").isNotNull()).distinct()
        gone = table.select("id").join(named, "id", "left_semi")
        n_req = req.agg(F.count(F.lit(1)).alias("_n"))
        n_gone = gone.agg(F.count(F.lit(1)).alias("filas_eliminadas"))
        parts.append(n_gone.crossJoin(n_req).select(
            F.lit(tabla).alias("tabla"), "filas_eliminadas",
            (F.col("_n") - F.col("filas_eliminadas")).alias("solicitudes_sin_efecto")))
        tables[tabla] = table.join(gone, "id", "left_anti")
    return Outcome(result=parts[0].unionByName(parts[1]).unionByName(parts[2]), tables=tables)


DELETE_CATALOG_ROWS_SQL = """
WITH r AS (SELECT * FROM cambios_catalogo WHERE accion = 'eliminar'),
g AS (
  SELECT 'usuarios' AS tabla, COUNT(*) AS n FROM usuarios
  WHERE id IN (SELECT id FROM r WHERE tabla = 'usuarios')
  UNION ALL SELECT 'habitaciones', COUNT(*) FROM habitaciones
  WHERE id IN (SELECT id FROM r WHERE tabla = 'habitaciones')
  UNION ALL SELECT 'servicios', COUNT(*) FROM servicios
  WHERE id IN (SELECT id FROM r WHERE tabla = 'servicios')
)
SELECT g.tabla, g.n AS filas_eliminadas,
       (SELECT COUNT(*) FROM r WHERE r.tabla = g.tabla) - g.n AS solicitudes_sin_efecto
FROM g
"""


# Walks the valid inserts in seq order, carrying the usernames, emails (compared
# without case or accents) and room numbers taken so far.
VALIDATE_USERS_SQL = """
SELECT id, motivo IS NULL AS valido, motivo FROM (
  SELECT id,
         CASE WHEN username IS NULL OR password IS NULL OR email IS NULL OR nombre_completo IS NULL
                   OR rol IS NULL THEN 'campo_faltante'
              WHEN rol NOT IN ('ADMIN', 'RECEPCIONISTA', 'HUESPED') THEN 'valor_invalido'
              WHEN id > MIN(id) OVER (PARTITION BY lower(strip_accents(username))) THEN 'username_repetido'
              WHEN id > MIN(id) OVER (PARTITION BY lower(strip_accents(email))) THEN 'email_repetido'
         END AS motivo
  FROM usuarios)
"""

VALIDATE_ROOMS_SQL = """
SELECT id, motivo IS NULL AS valido, motivo FROM (
  SELECT id,
         CASE WHEN numero_habitacion IS NULL OR piso IS NULL OR tipo IS NULL OR capacidad IS NULL
                   OR precio IS NULL THEN 'campo_faltante'
              WHEN estado NOT IN ('disponible', 'ocupado', 'mantenimiento') THEN 'valor_invalido'
              WHEN id > MIN(id) OVER (PARTITION BY numero_habitacion) THEN 'numero_habitacion_repetido'
         END AS motivo
  FROM habitaciones)
"""

VALIDATE_SERVICES_SQL = """
SELECT id, motivo IS NULL AS valido, motivo FROM (
  SELECT id,
         CASE WHEN nombre IS NULL OR precio IS NULL THEN 'campo_faltante'
              WHEN disponibilidad NOT IN ('disponible', 'no disponible') THEN 'valor_invalido' END AS motivo
  FROM servicios)
"""

INSERT_CATALOG_ROWS_SQL = """WITH RECURSIVE
r AS (
  SELECT seq, tabla, cuerpo,
         COALESCE(CASE WHEN json_valid(cuerpo) THEN json_type(cuerpo) = 'OBJECT' END, FALSE)
           AS ok_json
  FROM cambios_catalogo WHERE accion = 'insertar'
),
f AS (
  SELECT seq, tabla, ok_json,
    CASE WHEN ok_json THEN cuerpo ->> '$.username' END AS username,
    CASE WHEN ok_json THEN cuerpo ->> '$.password' END AS password,
    CASE WHEN ok_json THEN cuerpo ->> '$.email' END AS email,
    CASE WHEN ok_json THEN cuerpo ->> '$.nombre_completo' END AS nombre_completo,
    CASE WHEN ok_json THEN cuerpo ->> '$.rol' END AS rol,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.numero_habitacion' AS INTEGER) END AS numero,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.piso' AS INTEGER) END AS piso,
    CASE WHEN ok_json THEN cuerpo ->> '$.tipo' END AS tipo,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.capacidad' AS INTEGER) END AS capacidad,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.precio' AS DECIMAL(10, 2)) END AS precio,
    CASE WHEN ok_json THEN cuerpo ->> '$.estado' END AS estado,
    CASE WHEN ok_json THEN cuerpo ->> '$.nombre' END AS nombre,
    CASE WHEN ok_json THEN cuerpo ->> '$.disponibilidad' END AS disponibilidad
  FROM r
),
c AS (
  SELECT *, strip_accents(lower(username)) AS ku, strip_accents(lower(email)) AS ke,
    CASE
      WHEN NOT ok_json THEN 'json_invalido'
      WHEN tabla = 'usuarios' AND (username IS NULL OR password IS NULL OR email IS NULL
           OR nombre_completo IS NULL OR rol IS NULL) THEN 'campo_faltante'
      WHEN tabla = 'habitaciones' AND (numero IS NULL OR piso IS NULL OR tipo IS NULL
           OR capacidad IS NULL OR precio IS NULL) THEN 'campo_faltante'
      WHEN tabla = 'servicios' AND (nombre IS NULL OR precio IS NULL) THEN 'campo_faltante'
      WHEN tabla = 'usuarios' AND rol NOT IN ('ADMIN', 'RECEPCIONISTA', 'HUESPED')
        THEN 'valor_invalido'
      WHEN tabla = 'habitaciones' AND estado IS NOT NULL
           AND estado NOT IN ('disponible', 'ocupado', 'mantenimiento') THEN 'valor_invalido'
      WHEN tabla = 'servicios' AND disponibilidad IS NOT NULL
           AND disponibilidad NOT IN ('disponible', 'no disponible') THEN 'valor_invalido'
      WHEN tabla = 'usuarios' AND (strip_accents(lower(username)) IN
             (SELECT strip_accents(lower(username)) FROM usuarios)
           OR strip_accents(lower(email)) IN (SELECT strip_accents(lower(email)) FROM usuarios))
        THEN 'duplicado'
      WHEN tabla = 'habitaciones' AND numero IN (SELECT numero_habitacion FROM habitaciones)
        THEN 'duplicado'
    END AS m
  FROM f
),
cand AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM c WHERE m IS NULL),
walk AS (
  SELECT CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BOOLEAN) AS ok,
         CAST([] AS VARCHAR[]) AS tu, CAST([] AS VARCHAR[]) AS te, CAST([] AS INTEGER[]) AS tn
  UNION ALL
  SELECT c.rn, c.seq, x.ok,
         CASE WHEN x.ok AND c.tabla = 'usuarios' THEN list_append(w.tu, c.ku) ELSE w.tu END,
         CASE WHEN x.ok AND c.tabla = 'usuarios' THEN list_append(w.te, c.ke) ELSE w.te END,
         CASE WHEN x.ok AND c.tabla = 'habitaciones' THEN list_append(w.tn, c.numero) ELSE w.tn END
  FROM walk w JOIN cand c ON c.rn = w.rn + 1,
  LATERAL (SELECT CASE
      WHEN c.tabla = 'usuarios' THEN NOT list_contains(w.tu, c.ku) AND NOT list_contains(w.te, c.ke)
      WHEN c.tabla = 'habitaciones' THEN NOT list_contains(w.tn, c.numero)
      ELSE TRUE END AS ok) x
)
SELECT k.seq, k.tabla, k.m IS NULL AND w.ok AS aceptada,
       CASE WHEN k.m IS NOT NULL THEN k.m WHEN w.ok THEN NULL ELSE 'duplicado' END AS motivo,
       CASE WHEN k.m IS NULL AND w.ok THEN k.seq + CASE k.tabla
            WHEN 'usuarios' THEN (SELECT max(id) FROM usuarios)
            WHEN 'habitaciones' THEN (SELECT max(id) FROM habitaciones)
            ELSE (SELECT max(id) FROM servicios) END END AS id
FROM c k LEFT JOIN walk w ON w.seq = k.seq
"""


# Walks the valid updates in seq order, carrying each updated row's current unique
# values; a stored row keeps its value until an applied update replaces it.
UPDATE_CATALOG_ROWS_SQL = """WITH RECURSIVE
r AS (
  SELECT seq, tabla, id, cuerpo,
         COALESCE(CASE WHEN json_valid(cuerpo) THEN json_type(cuerpo) = 'OBJECT' END, FALSE)
           AS ok_json,
         CASE tabla WHEN 'usuarios' THEN id IN (SELECT id FROM usuarios)
                    WHEN 'habitaciones' THEN id IN (SELECT id FROM habitaciones)
                    ELSE id IN (SELECT id FROM servicios) END AS known
  FROM cambios_catalogo WHERE accion = 'actualizar'
),
f AS (
  SELECT seq, tabla, id, ok_json, COALESCE(known, FALSE) AS known,
    CASE WHEN ok_json THEN cuerpo ->> '$.username' END AS username,
    CASE WHEN ok_json THEN cuerpo ->> '$.email' END AS email,
    CASE WHEN ok_json THEN cuerpo ->> '$.nombre_completo' END AS nombre_completo,
    CASE WHEN ok_json THEN cuerpo ->> '$.rol' END AS rol,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.numero_habitacion' AS INTEGER) END AS numero,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.piso' AS INTEGER) END AS piso,
    CASE WHEN ok_json THEN cuerpo ->> '$.tipo' END AS tipo,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.capacidad' AS INTEGER) END AS capacidad,
    CASE WHEN ok_json THEN TRY_CAST(cuerpo ->> '$.precio' AS DECIMAL(10, 2)) END AS precio,
    CASE WHEN ok_json THEN cuerpo ->> '$.estado' END AS estado,
    CASE WHEN ok_json THEN cuerpo ->> '$.nombre' END AS nombre,
    CASE WHEN ok_json THEN cuerpo ->> '$.disponibilidad' END AS disponibilidad
  FROM r
),
c AS (
  SELECT *, strip_accents(lower(username)) AS ku, strip_accents(lower(email)) AS ke,
    CASE
      WHEN NOT known THEN 'id_inexistente'
      WHEN NOT ok_json THEN 'json_invalido'
      WHEN tabla = 'usuarios' AND (username IS NULL OR email IS NULL
           OR nombre_completo IS NULL OR rol IS NULL) THEN 'campo_faltante'
      WHEN tabla = 'habitaciones' AND (numero IS NULL OR piso IS NULL OR tipo IS NULL
           OR capacidad IS NULL OR precio IS NULL) THEN 'campo_faltante'
      WHEN tabla = 'servicios' AND (nombre IS NULL OR precio IS NULL) THEN 'campo_faltante'
      WHEN tabla = 'usuarios' AND rol NOT IN ('ADMIN', 'RECEPCIONISTA', 'HUESPED')
        THEN 'valor_invalido'
      WHEN tabla = 'habitaciones' AND estado IS NOT NULL
           AND estado NOT IN ('disponible', 'ocupado', 'mantenimiento') THEN 'valor_invalido'
      WHEN tabla = 'servicios' AND disponibilidad IS NOT NULL
           AND disponibilidad NOT IN ('disponible', 'no disponible') THEN 'valor_invalido'
    END AS m
  FROM f
),
cand AS (
  SELECT c.*, row_number() OVER (ORDER BY c.seq) AS rn,
    CASE WHEN c.tabla = 'usuarios' THEN (SELECT COALESCE(list(u.id), []) FROM usuarios u
         WHERE strip_accents(lower(u.username)) = c.ku) ELSE [] END AS orig_u,
    CASE WHEN c.tabla = 'usuarios' THEN (SELECT COALESCE(list(u.id), []) FROM usuarios u
         WHERE strip_accents(lower(u.email)) = c.ke) ELSE [] END AS orig_e,
    CASE WHEN c.tabla = 'habitaciones' THEN (SELECT COALESCE(list(h.id), []) FROM habitaciones h
         WHERE h.numero_habitacion = c.numero) ELSE [] END AS orig_n
  FROM c WHERE c.m IS NULL
),
walk AS (
  SELECT CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BOOLEAN) AS ok,
         CAST([] AS STRUCT(t VARCHAR, id BIGINT, ku VARCHAR, ke VARCHAR, n INTEGER)[]) AS acc
  UNION ALL
  SELECT c.rn, c.seq, x.ok,
         CASE WHEN x.ok AND c.tabla <> 'servicios' THEN list_append(
                list_filter(w.acc, lambda a: NOT (a.t = c.tabla AND a.id = c.id)),
                {'t': c.tabla, 'id': c.id, 'ku': c.ku, 'ke': c.ke, 'n': c.numero})
              ELSE w.acc END
  FROM walk w JOIN cand c ON c.rn = w.rn + 1,
  LATERAL (SELECT CASE
    WHEN c.tabla = 'usuarios' THEN NOT (
      len(list_filter(c.orig_u, lambda i: i <> c.id AND NOT list_contains(
          list_transform(list_filter(w.acc, lambda a: a.t = 'usuarios'), lambda a: a.id), i))) > 0
      OR len(list_filter(c.orig_e, lambda i: i <> c.id AND NOT list_contains(
          list_transform(list_filter(w.acc, lambda a: a.t = 'usuarios'), lambda a: a.id), i))) > 0
      OR len(list_filter(w.acc, lambda a: a.t = 'usuarios' AND a.id <> c.id
                         AND (a.ku = c.ku OR a.ke = c.ke))) > 0)
    WHEN c.tabla = 'habitaciones' THEN NOT (
      len(list_filter(c.orig_n, lambda i: i <> c.id AND NOT list_contains(
          list_transform(list_filter(w.acc, lambda a: a.t = 'habitaciones'), lambda a: a.id), i)))
        > 0
      OR len(list_filter(w.acc, lambda a: a.t = 'habitaciones' AND a.id <> c.id
                         AND a.n = c.numero)) > 0)
    ELSE TRUE END AS ok) x
)
SELECT k.seq, k.tabla, k.id, k.m IS NULL AND COALESCE(w.ok, FALSE) AS aplicada,
       CASE WHEN k.m IS NOT NULL THEN k.m WHEN w.ok THEN NULL ELSE 'duplicado' END AS motivo
FROM c k LEFT JOIN walk w ON w.seq = k.seq
"""

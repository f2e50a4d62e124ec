"""Probable duplicate people against comparing every pair of names; all names are made up for the test."""

import random

from pyspark.sql import functions as F

from posada.operators.people import duplicate_people
from posada.plans.operations import duplicate_people as over_tables
from posada.sources.tables import Tables
from tests.compare import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_people(names):
    person = list(range(len(names)))
    near = [(i, j) for i, a in enumerate(names) for j, b in enumerate(names[:i])
            if a == b or min(len(a), len(b)) >= 10 and distance(a, b) <= 2]
    for _ in names:
        for i, j in near:
            person[i] = person[j] = min(person[i], person[j])
    return {i: (p, person.count(p)) for i, p in enumerate(person) if person.count(p) > 1}


def people(df):
    return {r.id: (r.id_persona, r.cuentas) for r in duplicate_people(df).collect()}


def test_people_equal_those_of_all_pairs(spark):
    draw, names = random.Random(4), []
    for _ in range(60):
        names.append("".join(draw.choices("ab", k=draw.randint(8, 14))))
    for k in range(120):  # few letters and edits of edits, so that many names are nearly two edits apart
        name = list(names[draw.randrange(len(names))])
        for _ in range(draw.randint(1, 3)):
            at, edit = draw.randrange(len(name)), draw.randrange(3)
            name[at:at + (edit > 0)] = draw.choices("abcdefgh", k=edit < 2)
        names.append("".join(name))
    names += ["", "short", "shorT".lower(), "shirt", "x" * 150, "x" * 148 + "yy"]
    for part in (names, names[60:90], [f"{w} {k:06d}" for k, w in enumerate(["guest"] * 12 + ["huesped"] * 3)]):
        df = spark.createDataFrame(list(enumerate(part)), "id long, nombre_completo string")
        assert people(df) == plain_people(part)


def test_people_are_the_same_however_many_names_are_compared(spark, monkeypatch):
    draw = random.Random(9)
    names = [f"{w} {draw.randrange(10**5):05d}" for w in ["guest"] * 90 + ["hotel guest"] * 40 + ["gest"] * 20]
    df = spark.createDataFrame(list(enumerate(names)), "id long, nombre_completo string")
    for most in (1, 5, 1000):
        monkeypatch.setattr("posada.operators.people.MOST_COMPARED", most)
        assert people(df) == plain_people(names)


def test_small_tables_of_long_names_need_no_large_broadcast(spark, scratch):
    draw = random.Random(5)
    names = ["".join(draw.choices("abcdefghij", k=60)) for _ in range(300)]
    names += [name[1:] for name in names]
    df = spark.createDataFrame(list(enumerate(names)), "id long, nombre_completo string")
    df.write.parquet(f"{scratch}/names")  # files tell Spark how small the table is
    spark.conf.set("spark.sql.maxBroadcastTableSize", "48m")
    try:
        assert people(spark.read.parquet(f"{scratch}/names")) == {i: (i % 300, 2) for i in range(600)}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_case_accents_and_spacing_do_not_matter(spark):
    names = ["José  Peña Ruiz", "jose pena ruiz ", "Jose Penna Ruis", "JOSÉ PEÑA RUIZ", "Ana", " ANÁ ", "Eva", "", "  "]
    df = spark.createDataFrame(list(enumerate(names)), "id long, nombre_completo string")
    assert people(df) == {0: (0, 4), 1: (0, 4), 2: (0, 4), 3: (0, 4), 4: (4, 2), 5: (4, 2), 7: (7, 2), 8: (7, 2)}
    assert people(df.limit(0)) == {}


def test_planted_variants_of_stored_names_are_found(spark):
    users = Tables(spark, data_dir("sf0.01")).usuarios.select("id", "nombre_completo")
    before = people(users)
    edited = F.concat(F.lit("x"), F.upper(F.expr("substring(nombre_completo, 2)")), F.lit(" y"))
    planted = users.where("id % 10 = 3 AND length(trim(nombre_completo)) >= 10").select((-F.col("id")).alias("id"), edited.alias("nombre_completo"))
    one = planted.withColumn("nombre_completo", F.expr("substring(nombre_completo, 1, length(nombre_completo) - 2)"))
    after = people(users.union(one))
    assert one.count() > 10 and all(r.id in after and -r.id in after and after[r.id] == after[-r.id] for r in one.collect())
    assert set(before) <= set(after) and {r.id for r in over_tables(spark, data_dir("sf0.01")).collect()} == set(before)

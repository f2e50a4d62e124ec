"""Cancellation risk of bookings, learned from past bookings with Spark ML.

Labels: status exactly 'cancelada' is 1, exactly 'finalizada' or 'pagada' is 0;
other bookings are unlabelled.  Features use only what is known when the booking
is made: days from creation to check-in, nights, room type, capacity and price,
check-in weekday and month, party size and the holder's number of earlier
bookings.  Never the booking's own status, charges or stored total.

The model is a logistic regression (distributed gradient aggregation), trained
on labelled bookings checking in before the cut-off date and evaluated on the
labelled ones from the cut-off on.  Every active booking is scored too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import nights
from posada.functions.numbering import sequence_number
from posada.session import ensure_checkpoint_dir

CUTOFF = dt.date(2026, 1, 1)
NUMERIC = ["antelacion", "noches", "capacidad", "precio", "personas", "reservas_previas",
           "sin_creacion", "sin_habitacion"]
CATEGORICAL = ["tipo_norm", "dia_semana", "mes"]


def booking_features(reservas: DataFrame, habitaciones: DataFrame,
                     huesped_reserva: DataFrame) -> DataFrame:
    """One row per booking with its label (NULL when unlabelled) and booking-time features.

    The holder's earlier bookings are numbered with ``sequence_number`` so a
    holder with a large share of all bookings is not sorted in one task.
    """
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "tipo", "capacidad",
                                F.col("precio").cast("double").alias("precio"))
    party = huesped_reserva.groupBy("id_reserva").agg(F.count(F.lit(1)).alias("personas"))
    prior = sequence_number(reservas.select("id_reserva", "id_cliente"),
                            [F.col("id_reserva").asc()], group_cols=["id_cliente"],
                            name="_orden")
    label = (F.when(F.col("estado") == "cancelada", F.lit(1.0))
             .when(F.col("estado").isin("finalizada", "pagada"), F.lit(0.0)))
    lead = F.datediff(F.col("fecha_inicio"), F.to_date("fecha_creacion"))
    return (reservas.join(rooms, "id_habitacion", "left")
            .join(party, "id_reserva", "left")
            .join(prior.select("id_reserva", "_orden"), "id_reserva", "left")
            .select("id_reserva", "estado", "fecha_inicio", label.alias("label"),
                    F.coalesce(lead, F.lit(0)).cast("double").alias("antelacion"),
                    nights().cast("double").alias("noches"),
                    F.coalesce(F.lower(F.trim("tipo")), F.lit("desconocido")).alias("tipo_norm"),
                    F.coalesce("capacidad", F.lit(0)).cast("double").alias("capacidad"),
                    F.coalesce("precio", F.lit(0.0)).alias("precio"),
                    F.coalesce("personas", F.lit(0)).cast("double").alias("personas"),
                    (F.col("_orden") - 1).cast("double").alias("reservas_previas"),
                    F.col("fecha_creacion").isNull().cast("double").alias("sin_creacion"),
                    F.col("tipo").isNull().cast("double").alias("sin_habitacion"),
                    F.dayofweek("fecha_inicio").cast("string").alias("dia_semana"),
                    F.month("fecha_inicio").cast("string").alias("mes")))


def _pipeline() -> Pipeline:
    # One indexer for all categorical columns: a single pass over the features.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="num")
    scaler = StandardScaler(inputCol="num", outputCol="num_scaled", withMean=True)
    assembler = VectorAssembler(inputCols=["num_scaled"] + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20,
                               regParam=0.001)
    return Pipeline(stages=[indexer, encoder, numeric, scaler, assembler, model])


def _probability(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the fitted regression's probability as an expression of its weights.

    The fitted regression itself keeps a summary of its training, which holds the session;
    tasks that score with it fail once the session has an observation.
    """
    *prepare, regression = fitted.stages
    weights = F.array(*[F.lit(float(w)) for w in regression.coefficients.toArray()])
    products = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
    score = F.aggregate(products, F.lit(float(regression.intercept)), lambda total, x: total + x)
    return PipelineModel(prepare).transform(rows).withColumn("probability", 1 / (1 + F.exp(-score)))


def score_bookings(reservas: DataFrame, habitaciones: DataFrame, huesped_reserva: DataFrame,
                   cutoff: dt.date = CUTOFF) -> DataFrame:
    """Scores of evaluation and active bookings, with the evaluation rows' ``label``."""
    # Every pipeline stage scans the features; materialise them once in the shared
    # checkpoint folder instead of recomputing the joins per stage and iteration.
    ensure_checkpoint_dir(reservas.sparkSession)
    feats = booking_features(reservas, habitaciones, huesped_reserva).checkpoint(eager=True)
    labelled = feats.filter(F.col("label").isNotNull())
    train = labelled.filter(F.col("fecha_inicio") < F.lit(cutoff))
    share = train.agg(F.avg("label")).first()[0]
    scored_rows = feats.filter(
        (F.col("label").isNotNull() & (F.col("fecha_inicio") >= F.lit(cutoff)))
        | (F.col("estado") == "activa"))
    if share in (None, 0.0, 1.0):
        # Nothing to tell apart: every booking gets the known share, or even odds.
        scored = scored_rows.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        scored = _probability(_pipeline().fit(train), scored_rows)
    return scored.select(
        "id_reserva",
        F.when(F.col("label").isNotNull(), F.lit("evaluacion")).otherwise(F.lit("activa"))
        .alias("conjunto"),
        F.col("probability").alias("prob_cancelacion"),
        "label")


def cancellation_risk_scores(reservas: DataFrame, habitaciones: DataFrame,
                             huesped_reserva: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``id_reserva``, ``conjunto`` ('evaluacion' or 'activa') and ``prob_cancelacion``."""
    return score_bookings(reservas, habitaciones, huesped_reserva, cutoff).drop("label")


def evaluation_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of the evaluation rows of ``score_bookings``."""
    rows = scores.filter(F.col("conjunto") == "evaluacion")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob_cancelacion",
                                              labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(rows)

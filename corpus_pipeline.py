"""From raw documents to training sequences, one written table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last
return the columns of ``docs``.  Every stage gets what the one before it kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import mixing, near_duplicates, packing, quality, queries, secrets
from posada.session import ensure_checkpoint_dir, scratch_path

#: How many places of dropped rows are sent to every executor, some 60 bytes each.
SENT_ROWS = 4_000_000


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the rules or read unlike trusted ones."""
    ratios = quality.trigram_ratios(docs, queries.trusted_documents(spark, tables_dir))
    judged = quality.with_quality(docs.select("text", F.struct("*").alias("doc")), ratios)
    return judged.where("quality.kept").select("doc.*")


def _stored(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as a table in files, where each row has a place of its own."""
    try:
        docs.select(docs.metadataColumn("_metadata"))
        return docs
    except AnalysisException:
        folder = scratch_path(spark, "documents")
        docs.write.parquet(folder)
        return spark.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by their place in the table's files, so those without a doc_id, or
    with the same one, are dropped only as near copies of another.  The texts stay where they
    are: only the places of the rows to drop are sent to them.  Beyond ``SENT_ROWS`` such
    rows the two tables are joined by a shuffle instead.
    """
    docs = _stored(spark, docs)
    file = docs.metadataColumn("_metadata")
    # Rows without an id come last in their group.
    key = F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"),
                   F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))
    found = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    ensure_checkpoint_dir(spark)
    dropped = found.where("NOT kept").select("doc_id.file", "doc_id.row").checkpoint()
    dropped = F.broadcast(dropped) if dropped.count() <= SENT_ROWS else dropped
    place = (F.xxhash64(file["file_path"]) == dropped["file"]) & (file["row_index"] == dropped["row"])
    return docs.join(dropped, place, "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials that look live; every document stays."""
    return secrets.redact(docs, *queries.owners())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources to bring domains closer to their target weights."""
    return mixing.mix(docs, queries.domain_tree(), queries.DOMAIN_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last stage's table."""
    folder = scratch_path(spark, "corpus")
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

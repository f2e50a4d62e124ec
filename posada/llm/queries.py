"""Each corpus operator applied to a whole table of a folder, with production settings.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import centroids, chat, embeddings, language, licences, manifest, mixing, near_duplicates, packing, quality
from posada.llm import secrets, url_filter, warc

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))
#: Words that mark a host as a spam site when a label of its name has them.
SPAM_WORDS = ("spam", "casino", "bets", "pills", "loans", "porn")
#: Sources taken from the web, and the share of tokens that each domain should have.  A domain with
#: few texts is repeated for as many epochs as the mix allows and may stay below its share.
CRAWLED_SOURCES = ("src0",)
DOMAIN_WEIGHTS = {("crawled",): 0.3, ("curated",): 0.7}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def domain_tree() -> dict[str, Column]:
    """The levels that documents are mixed by."""
    crawled = F.col("source").isin(*CRAWLED_SOURCES)
    return {"domain": F.when(crawled, "crawled").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def owners() -> tuple[Column, Column]:
    """Repository and owner of a document: a source owns a repository for each language."""
    return F.concat_ws("/", "source", "lang"), F.col("source")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC files and read back, repeated payloads as revisits."""
    return (warc.archive_round_trip(table(spark, tables_dir, "pages"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85% the same."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, small sources repeated to bring domains closer to their target weights."""
    return mixing.mix(table(spark, tables_dir, "documents"), domain_tree(), DOMAIN_WEIGHTS)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are known licences, and those with licence notices."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many of them look live."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"), *owners())
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["rank"] < len(secrets.BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in secrets.BASE_KINDS],
                        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(spans).alias("spans"),
                        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embeddings.near_vectors(table(spark, tables_dir, "embeddings"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url; hosts with spam names are listed as blocked."""
    pages = table(spark, tables_dir, "pages")
    host, _ = url_filter.host_and_path(F.col("url"))
    listed = pages.select(host.alias("host")).where(F.col("host").rlike("|".join(SPAM_WORDS))).distinct()
    return url_filter.judge_urls(pages, URL_RULES, listed)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' tokens cut into sequences of 4096, neighbours being alike."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures of every document and whether it reads like trusted ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = quality.trigram_ratios(docs, trusted_documents(spark, tables_dir))
    return quality.with_quality(docs, ratios).select("doc_id", "quality.*")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped around 40 centroids in five rounds, started from vectors drawn by a hash of their id."""
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"), k=40, rounds=5, order=draw)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Chat records of any known layout formatted for training, and digests of what the result says."""
    turns = chat.canonical_turns(records).where("known")
    return chat.conversation_digests(chat.format_turns(turns.select("conv_id", "turn", "part", "role", "text")))


def verified_documents(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether each row that arrived (``arrived``) belongs to it."""
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    digest = lambda row: manifest.leaf_digest(*[F.col(row + name) for name in fields])
    leaves = docs.select("doc_id", "lang", digest("").alias("leaf"), digest("arrived.").alias("arrived"))
    proven = manifest.with_proofs(leaves).withColumn("folded_root", manifest.folded(F.col("arrived"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

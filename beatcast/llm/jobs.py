"""Jobs that run the corpus operators on a directory of tables, using the production settings.

Jobs that train a model use a holdout set, selected by a checksum of the document id, so that their results show how
well the model generalizes to unseen text.
"""

import logging
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, size

from beatcast.llm.decontamination import flag_contaminated
from beatcast.llm.fingerprints import fingerprint
from beatcast.llm.flow import Source
from beatcast.llm.language_id import fit_language_identifier
from beatcast.llm.language_model import score_documents
from beatcast.llm.mixing import mix_sources
from beatcast.llm.near_duplicates import near_duplicate_classes
from beatcast.llm.pseudonyms import pseudonymize
from beatcast.llm.quality import fit_quality_model
from beatcast.llm.text import document_key, word_count
from beatcast.llm.toxicity import fit_toxicity_model
from beatcast.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from beatcast.sources.tables import table_path
from beatcast.workspace import materialize

log = logging.getLogger(__name__)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
# Spark redacts settings with "secret" in their name from its logs.
SECRET_CONFIG_KEY = "spark.beatcast.pseudonyms.secret"
DEMO_KEY = "for trial runs only"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows where the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the secret in ``spark.beatcast.pseudonyms.secret``, or warn and fall back to the insecure demo key."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return (secret or DEMO_KEY).encode()


def source_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one third of the labels from training."""
    docs = read(spark, data_dir)
    is_held_out = held_out(3, 1)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    return _build_predictions(docs, is_held_out, model.judge()["score"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read(spark, data_dir)
    is_held_out = held_out(5, 0)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    return _build_predictions(docs, is_held_out, model.score())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL; unmatched pages are allowed."""
    return apply_url_rules(read(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, even with some words replaced."""
    return flag_contaminated(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out one seventh of the corpus from training."""
    scores = score_documents(read(spark, data_dir), ~held_out(7, 2))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", (~col("trained")).alias("held_out"), *metric_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejections, holding out one quarter of the corpus from training."""
    docs = read(spark, data_dir)
    is_held_out = held_out(4, 2)
    predictions = docs.select(
        "doc_id",
        is_held_out,
        fit_language_identifier(docs.where(~is_held_out)).identify().alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, returning the new text and the replaced spans."""
    pseudonymized = read(spark, data_dir).select(
        "doc_id", pseudonymize("text", get_pseudonym_key(spark)).alias("new")
    )
    return pseudonymized.select(
        "doc_id", "new.text", size("new.spans").alias("n_replaced"), "new.spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources while preserving the total word count, sampling each document at most three times."""
    doc_sizes = read(spark, data_dir).select(
        "doc_id", "source", document_key().alias("key"), word_count().alias("size")
    )
    mixed = mix_sources(
        materialize(doc_sizes), array("source"), col("size"), source_weights, key="key"
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return read(spark, data_dir).select("doc_id", fingerprint().alias("fingerprint"))


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _build_predictions(
    docs: DataFrame, is_held_out: Column, score: Column
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

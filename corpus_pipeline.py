"""Build a training mix from raw documents with language filtering, deduplication, decontamination and pseudonymization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Columns outside the
documents schema pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length, struct

from beatcast.llm import jobs
from beatcast.llm.decontamination import drop_contaminated
from beatcast.llm.language_id import fit_language_identifier
from beatcast.llm.mixing import mix_sources, explode_copies
from beatcast.llm.near_duplicates import drop_near_duplicates
from beatcast.llm.pseudonyms import pseudonymize
from beatcast.llm.text import document_key, word_count
from beatcast.workspace import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages labeled in ``lang``.

    Documents with a null ``lang`` are not used to fit the identifier, but are still filtered by their text.
    """
    return docs.where(~fit_language_identifier(docs).identify()["rejected"])


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows, exact duplicates and near-duplicates, keeping one row with each group's lowest ``doc_id``."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and recompute ``n_chars``. All rows are kept, and null text stays null."""
    pseudonymized = docs.withColumn(
        "text", pseudonymize("text", jobs.get_pseudonym_key(spark))["text"]
    )
    return pseudonymized.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each document up to three times, numbered in ``copy``.

    Null is treated as a separate source, and documents with no words are dropped.
    """
    packed_df = docs.select(struct("*").alias("document"), "doc_id", "source", "text")
    mixed_df = mix_sources(
        packed_df,
        array("source"),
        word_count(),
        jobs.source_weights,
        key=document_key(),
    )
    columns = [col("document")[name].alias(name) for name in docs.drop("copy").columns]
    return explode_copies(mixed_df).select(*columns, "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_overlaps),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written as Parquet to a new ``output_dir`` subdirectory named after the stage, then read
    back for the next stage. ``output_dir`` defaults to a directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = jobs.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs

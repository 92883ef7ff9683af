"""Pipeline that turns raw documents into a tokenized training mix, materializing each stage."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from grandstand.llm import jobs
from grandstand.llm.columns import packed, unpack_columns
from grandstand.llm.language_id import fit_language_model, identify_language
from grandstand.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from grandstand.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    fit_markov_models,
    redact,
)
from grandstand.llm.simhash import drop_near_duplicates
from grandstand.llm.tables import read_corpus_table
from grandstand.sources.workspace import materialize, scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    identified_df = identify_language(
        packed(docs, text=col("text")), fit_language_model(docs)
    )
    return unpack_columns(identified_df.filter(~col("ambiguous")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for modified documents."""
    models = fit_markov_models(bootstrap_samples(docs))
    scanned_df = find_secrets(packed(docs, text=col("text")), models)
    redacted_df = scanned_df.withColumn("text", redact(col("text"), col("secrets")))
    new_length = when(col("text") != col("row.text"), length("text"))
    return unpack_columns(
        redacted_df, text=col("text"), n_chars=coalesce(new_length, "row.n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    packed_df = packed(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    plan = plan_mix(
        packed_df,
        assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        max_epochs=jobs.MAX_EPOCHS,
    )
    return unpack_columns(apply_mix(plan))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece IDs, verifying that they decode back to the text."""
    return jobs.with_verified_pieces(docs).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage reads the previous stage's Parquet output.

    A stage's output is deleted once the next stage is materialized, so the shared directory holds
    at most two copies of the corpus, and only the final result remains at the end.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            with cleanup_stack.pop_all(), scratch():
                docs = materialize(stage(spark, docs, sf_dir), cleanup_stack)
        return materialize(final_stage(spark, docs, sf_dir))

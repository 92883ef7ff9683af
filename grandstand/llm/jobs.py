"""Jobs that apply each operator to a full table using the corpus build settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from grandstand.llm import chat, secret_scan
from grandstand.llm.embedding_dedup import group_embeddings
from grandstand.llm.language_id import fit_language_model, identify_language
from grandstand.llm.lm_scoring import score_texts
from grandstand.llm.lm_training import fit_suffix_tree
from grandstand.llm.mixing import assign_cyclic_weights, plan_mix
from grandstand.llm.neighbours import nearest_neighbours
from grandstand.llm.pieces import encode_and_verify, load_piece_model
from grandstand.llm.simhash import group_near_duplicates
from grandstand.llm.tables import read_corpus_table
from grandstand.llm.token_counts import count_tokens, line_sections, load_encoding
from grandstand.llm.vocabularies import vocabulary_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
PIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(int(model.tree.counts[0])).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity of at least 0.9 and flag one per group to keep."""
    return group_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with loss mask spans."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def conversation_digests(
    turns: DataFrame, sample_bytes: int = chat.SAMPLE_BYTES
) -> DataFrame:
    """Format conversations, then parse and hash the turns and loss text for round-trip validation.

    Spark cannot compute SHA-256 incrementally, so the samples of a split conversation are parsed
    separately and concatenated only for hashing.
    """
    text, newline = col("text"), lit("\n")
    samples = chat.format_conversations(turns, sample_bytes=sample_bytes)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    parsed_turns = chat.parse_turns(text, continued_role=col("continued_role"))
    parsed = samples.withColumn("turns", parsed_turns).withColumns(
        {
            "lines": array_join(lines, ""),
            "loss": array_join(chat.extract_loss_texts(text, col("loss_spans")), ""),
            "n_turns": size("turns"),
            "formatted_chars": length(text),
        }
    )
    sorted_samples = sort_array(collect_list(struct("sample", "lines", "loss")))
    texts = (
        array_join(sorted_samples[name], "").alias(name) for name in ("lines", "loss")
    )
    counts = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_messages")
    )
    reassembled = parsed.filter("cut").groupBy("conv_id").agg(*texts, *counts)
    return reassembled.union(
        parsed.filter(~col("cut")).select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and group documents linked by Hamming distance at most 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def section_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and by section type (title, prose and table)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoding = load_encoding(vocabulary_path(RANK_FILE, tokenizer_dir))

    def sum_section_tokens(name: str) -> Column:
        counts = F.filter("sections", lambda section: section["name"] == name)[
            "n_tokens"
        ]
        return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            f"{name}_tokens"
        )

    return count_tokens(docs, encoding, line_sections("text")).select(
        "doc_id",
        "n_tokens",
        *map(sum_section_tokens, ("title", "prose", "table")),
        "n_crossing",
        "sections",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as piece IDs and check whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = with_verified_pieces(docs, tokenizer_dir)
    return encoded.select("doc_id", "n_pieces", "round_trip", "piece_ids")


def with_verified_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether decoding reproduces the text)."""
    model = load_piece_model(vocabulary_path(PIECE_FILE, tokenizer_dir))
    return encode_and_verify(docs, model).withColumn(
        "n_pieces", size("piece_ids").cast("long")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours, by inner product, of every twentieth ID."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return nearest_neighbours(embeddings, queries, k=20).neighbours


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of two of three folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind, and a digest of the rule-based matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    models = secret_scan.fit_markov_models(secret_scan.bootstrap_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        items = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.KINDS
    ]
    return secret_scan.find_secrets(docs, models).select(
        "doc_id",
        *counts[:-1],
        sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        counts[-1],
    )


def _in_fold(fold: int, of: int) -> Column:
    """Flag documents whose ID hashes to the holdout ``fold``; null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")

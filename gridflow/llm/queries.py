"""Corpus jobs. Each applies one operator to a full table in a directory of Parquet tables."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from gridflow.llm.jaccard import cluster_near_duplicates
from gridflow.llm.licenses import scan_licenses
from gridflow.llm.lines import drop_boilerplate
from gridflow.llm.mixing import mix_sources
from gridflow.llm.neighbours import build_index, search_index
from gridflow.llm.packing import pack_sequences
from gridflow.llm.quality import (
    apply_quality_rules,
    default_quality_rules,
    compute_text_metrics,
)
from gridflow.llm.quotas import Source
from gridflow.llm.sharding import shuffle_into_shards
from gridflow.llm.substrings import remove_repeated_passages
from gridflow.llm.text import word_count, words
from gridflow.llm.tokens import resolve_tokenizer_path, with_token_ids
from gridflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.5

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4_096


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(_texts(spark, data_dir), labels_df)


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Build the default training mix, assigning ``MIX_WEIGHTS`` to the sources round-robin."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(MIX_WEIGHTS)))

    return mix_sources(docs, assign_weights, MIX_BUDGET, MIX_MAX_PASSES)


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents with the default tokenizer and pack them into sequences."""
    path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    tokenized_df = with_token_ids(docs, path, EOS_TOKEN_ID, word_by_word=True)
    return pack_sequences(tokenized_df, SEQUENCE_LENGTH)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact licence phrase matches and all of its detected licences."""
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and its ``kept`` flag."""
    metrics = compute_text_metrics(col("text"))
    rules = default_quality_rules({name: col(name) for name in metrics})
    return apply_quality_rules(
        _texts(spark, data_dir).withColumns(metrics), rules
    ).select(
        "doc_id",
        *metrics,
        (rules["too_short"] | rules["repeated_words"]).alias("base_failed"),
        "kept",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a remaining-text hash."""
    deduped_text = col("text")
    return remove_repeated_passages(_texts(spark, data_dir), window=50).select(
        "doc_id",
        (word_count(deduped_text) + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", words(deduped_text)), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, and its source's target."""
    mixed_df = build_training_mix(read_table(spark, data_dir, "documents"))
    n_sampled_words = col("copies") * col("size")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words.alias("taken")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate from each document and count the dropped lines."""
    cleaned_df = drop_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    return score_toxicity(
        _texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest: each chunk's location and a checksum of its token ids."""
    return tokenize_and_pack(_texts(spark, data_dir), tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sharding(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle into shards of equal row count and return a manifest of record sizes and locations."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(_texts(spark, data_dir), shards).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

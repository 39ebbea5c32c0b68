"""Queries that run the corpus operators with production settings. Each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.llm.decontamination import find_contamination
from clicktill.llm.documents import DOC_KEY
from clicktill.llm.exact_dedup import find_exact_duplicates
from clicktill.llm.language import fit_language_model, identify_language
from clicktill.llm.main_text import extract_main_text
from clicktill.llm.mixing import cycled_weights, mix_sources
from clicktill.llm.repeats import remove_repeated_passages
from clicktill.llm.sharding import plan_shards
from clicktill.llm.simhash import find_near_duplicates
from clicktill.llm.spans import count_span_words
from clicktill.llm.token_counts import count_tokens, read_vocabulary
from clicktill.operators.skew import ensure_parallelism

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
WINDOW_WORDS = 10
WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
MIN_REPEAT_WORDS = 50
SHARDS = 40
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark, window_words=WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        count_span_words(F.col("hit_spans")).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda i: words[i + 1 : i + 10])) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id, unnest(range(len(words))) AS start,
        unnest(list_transform(range(len(words)), lambda i: words[i + 1 : i + width])) AS phrase,
        width
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word
          FROM phrases JOIN windows USING (phrase, width))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    weights = cycled_weights(docs, WEIGHT_CYCLE)
    mix = mix_sources(docs, weights, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS)
    return mix.withColumn("first_position", F.get("positions", 0)).drop(
        "positions", DOC_KEY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and report the words removed."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, min_words=MIN_REPEAT_WORDS).select(
        "doc_id",
        (F.size("repeated_spans") > 0).alias("has_repeat"),
        count_span_words(F.col("repeated_spans")).alias("repeated_words"),
        count_span_words(F.col("removed_spans")).alias("removed_words"),
        F.to_json("removed_spans").alias("removed_spans"),
        "text",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, normalising whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(DOC_KEY)


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
      FROM documents)
WINDOW copies AS (PARTITION BY plain)
"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    return plan_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count unigram tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = read_vocabulary(path, scores_are_ranks=True)
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "content_path")

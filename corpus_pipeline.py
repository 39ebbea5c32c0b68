"""Build training shards from documents: identify language, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the ``documents`` columns; extra columns are dropped regardless of name.
Text is never truncated or modified, null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktill.llm import queries
from clicktill.llm.decontamination import find_contamination
from clicktill.llm.documents import DOC_KEY, join_documents
from clicktill.llm.language import UNDETERMINED, fit_language_model, identify_language
from clicktill.llm.mixing import cycled_weights, mix_sources
from clicktill.llm.sharding import plan_shards, write_by_shard
from clicktill.llm.simhash import find_near_duplicates
from clicktill.session import build_session
from clicktill.sources.files import Folder
from clicktill.sources.scratch import release_scratch_tables, materialize_scratch_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A 50/50 tie at both the family level and the language level scores 0.25.
MIN_LANGUAGE_SCORE = 0.3


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction, and use it to fill null labels.

    Null texts and texts without letters are dropped. The model is trained on the input's own
    labels, so fully unlabelled input returns no rows. Duplicate rows are kept or dropped together.
    """
    predictions_df = identify_language(docs, fit_language_model(docs))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled_df = predictions_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return labelled_df.where(is_confident).select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the document with the smallest id.

    Duplicate rows are also removed. Null and empty texts form a single group.
    """
    groups_df = find_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )
    return join_documents(
        groups_df.where("kept").select(DOC_KEY).distinct(), docs.select(COLUMNS)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    The whole document is dropped because answers tend to appear near the matched question.
    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    benchmark_df = queries.read_benchmark(spark, sf_dir)
    contamination_df = find_contamination(
        docs, benchmark_df, window_words=queries.WINDOW_WORDS
    )
    return contamination_df.where(F.size("hit_spans") == 0).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row each time a document is sampled.

    Null is treated as a separate source. Null and empty texts are sampled without consuming any
    budget, and duplicate rows are sampled separately.
    """
    weights = cycled_weights(docs, queries.WEIGHT_CYCLE)
    mix_df = mix_sources(
        docs, weights, budget_share=queries.BUDGET_SHARE, max_epochs=queries.MAX_EPOCHS
    )
    sampled_df = mix_df.select(DOC_KEY, F.explode("positions"))
    return join_documents(sampled_df.select(DOC_KEY), docs.select(COLUMNS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``text_crc32``, ``shard`` and ``slot`` columns.

    Identical texts, including duplicate rows, get separate slots in the same shard. Null text is
    treated as empty.
    """
    return join_documents(plan_shards(docs, queries.SHARDS), docs.select(COLUMNS))


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_scratch_table(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents of a data folder into a new folder of training shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards_dir", help="must not exist yet")
    args = parser.parse_args(argv)
    spark = build_session()
    if Folder(spark, args.shards_dir).exists("."):
        parser.error(f"{args.shards_dir} exists already")
    write_by_shard(run(spark, args.data_dir), args.shards_dir)


if __name__ == "__main__":
    main()

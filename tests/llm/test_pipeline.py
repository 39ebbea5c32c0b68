"""Test the corpus pipeline end to end on synthetic documents with injected edge cases."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clicktill.sources.scratch import materialize_scratch_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import create_arrow_table, collect_sorted, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(random.Random(0), 14)


def write_data_folder(data_dir, rows):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    benchmark_items = create_arrow_table(
        "item_id bigint, text string", [(1, QUESTION), (None, None)]
    )
    pq.write_table(benchmark_items, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(14)
    clean_rows = [
        (n, generate_text(rng, 200), "en", ("a", "b", "b", None)[n % 4], None)
        for n in range(80)
    ]
    clean_rows += [
        (80, generate_text(rng, 5000), None, "a", 1),
        (None, generate_text(rng, 50), "en", "a", 1),
    ]
    dirty_rows = [
        (100, None, "en", "a", 0),
        (101, "", None, None, None),
        (102, "12 34 !", "en", "a", 7),
        (103, clean_rows[0][1].upper(), "en", "b", 1),
        (104, clean_rows[80][1] + " w1", "en", "b", 1),
        (105, f"{generate_text(rng, 90)} {QUESTION}", "en", "a", 1),
    ]
    data_dir = write_data_folder(tmp_path, [])
    docs, stage_id_counts = (
        create_df(spark, DOCUMENTS_SCHEMA, [*clean_rows, clean_rows[1], *dirty_rows]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = materialize_scratch_table(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "kept", "shard"),
                data_dir,
            )
        )
        stage_id_counts.append(Counter(row.doc_id for row in docs.collect()))

    identified, deduplicated, decontaminated, mixed, sharded = stage_id_counts
    assert decontaminated == Counter(row[0] for row in clean_rows)
    assert deduplicated == decontaminated + Counter([105])
    assert identified == deduplicated + Counter([1, 103, 104])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert sharded == mixed
    total_words = sum(len(row[1].split()) for row in clean_rows)
    assert (
        abs(sum(len(row.text.split()) for row in docs.collect()) - 1.5 * total_words)
        <= 2500
    )
    assert docs.where("lang IS NULL").isEmpty()
    assert docs.select("shard", "slot").distinct().count() == mixed.total()


def test_cli_writes_shards_and_refuses_to_overwrite(spark, tmp_path):
    rng = random.Random(20)
    rows = [(n, generate_text(rng, 100), "en", "a", None) for n in range(10)]
    args = [write_data_folder(tmp_path, rows), str(tmp_path / "shards")]
    corpus_pipeline.main(args)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    written_rows = collect_sorted(spark.read.parquet(args[1]), "shard", "text")
    assert len(written_rows) == 15 and set(written_rows) == {row[:2] for row in rows}


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [])).collect() == []

"""Test language identification accuracy on held-out data."""

import random
import zlib

import numpy as np

from clicktill.llm.language import fit_language_model, identify_language
from clicktill.llm.queries import document_languages
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import collect_sorted, create_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages with real language codes. Languages in the same family share most syllables.
SYLLABLES = {
    "da": "sk en er og det øj",
    "sv": "sk en er och det äj",
    "nb": "sk en er og det kje",
    "es": "la de os que ción",
    "pt": "la de os que ção",
    "xx": "жи ву ка 語",
}


def generate_language_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


def test_held_out_accuracy_on_sample_documents(spark, samples):
    sf_dir = samples / "sf0.01"
    true_labels = dict(
        collect_sorted(
            spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    rows = document_languages(spark, str(sf_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_distinguishes_related_languages_regardless_of_partitioning(spark):
    rng = random.Random(10)
    langs = [*SYLLABLES] * 40 + ["da"] * 400
    rows = [
        (n, generate_language_text(rng, lang, 30), lang) for n, lang in enumerate(langs)
    ]
    rows += [rows[0], (None, rows[1][1], "sv")]
    rows += [(-1, None, "zz"), (-2, "123", "zz"), (-3, "hi", None)]
    labelled_df = with_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, rows), "draw", "rank", "rows"
    )
    model = fit_language_model(labelled_df, sample_rows=180)
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["xx"]]
    refitted_model = fit_language_model(labelled_df.repartition(5), sample_rows=180)
    assert np.array_equal(model.between, refitted_model.between)

    held_out = [
        (lang, generate_language_text(rng, lang, 40)) for lang in [*SYLLABLES] * 10
    ]
    held_out.append(
        (
            "pt",
            f"{generate_language_text(rng, 'xx', 500)} {generate_language_text(rng, 'pt', 200_000)}",
        )
    )
    docs = create_documents_df(spark, enumerate(text for _, text in held_out))
    predictions = collect_sorted(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [lang for lang, _ in held_out]
    repartitioned_df = identify_language(docs.repartition(7), model)
    assert predictions == collect_sorted(
        repartitioned_df, "doc_id", "lang_pred", "score"
    )


def test_handles_single_language_and_texts_without_letters(spark):
    model = fit_language_model(create_df(spark, LABELLED_SCHEMA, [(1, "hello", "en")]))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² _ \U0001f600 \x00"),
        (4, "語"),
        (4, "語"),
        (None, "a"),
    ]
    result_df = identify_language(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), model
    )
    assert collect_sorted(result_df, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        *((doc_id, "en", 1) for doc_id in (4, 4, None)),
    ]


def test_handles_empty_input(spark):
    model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted(
        identify_language(create_documents_df(spark, [(1, "a")]), model)
    ) == [(1, "a", "und", 0)]
    assert identify_language(create_documents_df(spark, []), model).collect() == []

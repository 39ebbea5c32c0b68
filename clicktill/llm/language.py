"""Two-stage language identification: predict the language family, then the language within it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktill.llm import svm
from clicktill.llm.arrays import lengths_to_offsets, run_start_mask, make_struct_array
from clicktill.llm.documents import with_derived_columns
from clicktill.llm.words import SUB_BATCH_BYTES, make_text_udf
from clicktill.sources.scratch import materialize_scratch_table

# Sorted keys and their counts. Each key packs a text index (high bits) and an n-gram hash.
NgramCounts = tuple[np.ndarray, np.ndarray]

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 15
# Odd multipliers for hashing character n-grams of length 1, 2 and 3.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Training data is augmented with excerpts of these lengths to improve accuracy on short texts.
_EXCERPT_CHARS = (16, 64)
_MARGIN_SHARPNESS = 3.0
_TEXT_CHUNK_PATTERN = re.compile(".{1,65536}[^ ]*", re.DOTALL)


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one-vs-one SVM weights between and within families."""

    families: Sequence[Sequence[str]]
    between: np.ndarray
    within: Sequence[np.ndarray]


def fit_language_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    cost: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train linear SVMs on hashed character n-grams, one SVM per task.

    Training uses at most ``sample_rows`` rows, with an equal quota per language. Sampling is
    deterministic, based on a hash of id and text; the id is not used otherwise. Rows with a null
    label or no letters are ignored, and duplicates count once. Empty input gives an empty model.
    """
    hashed_df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        F.xxhash64(id_col, text_col).alias("draw"),
    )
    valid_df = hashed_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    examples_df = materialize_scratch_table(
        _build_training_examples(_stratified_sample(valid_df, sample_rows))
    )
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs_by_family: dict[str | tuple[str], list[str]] = {}
    for (lang,) in sorted(examples_df.select("lang").distinct().collect()):
        langs_by_family.setdefault(family_by_lang.get(lang, (lang,)), []).append(lang)

    groups = list(langs_by_family.values())
    class_sets = [groups, *([[lang] for lang in group] for group in groups)]
    pair_sets = [list(combinations(classes, 2)) for classes in class_sets]
    weights = iter(
        _fit_svms(examples_df, [pair for pairs in pair_sets for pair in pairs], cost)
    )
    between, *within = (
        np.array(list(islice(weights, len(pairs)))) for pairs in pair_sets
    )
    return LanguageModel(groups, between, within)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted only from each row's full text.

    The score is the product of a sigmoid of the smallest margin at each stage: near 1 when both
    stages are confident and near 0.25 when both are ambiguous. It is not a calibrated probability.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Exact ties resolve to the first label. Duplicate rows get identical results, and empty
    input gives empty output.
    """
    predict_udf = make_text_udf(
        partial(_predict, model), "lang_pred string, score double"
    )
    output_cols = "lang_pred", "score"
    return with_derived_columns(
        docs_df, predict_udf(text_col), lambda pred: {c: pred[c] for c in output_cols}
    )


def _stratified_sample(rows: DataFrame, sample_rows: int) -> DataFrame:
    """Sample the lowest-hash rows per language, prefiltering so few other texts are shuffled."""
    counts_df = materialize_scratch_table(
        rows.groupBy("lang").agg(F.count_distinct("draw").alias("rows"))
    )
    quota = sample_rows // max(counts_df.count(), 1)
    if quota < 1:
        raise ValueError("sample_rows must be at least the number of languages")
    quantile = F.col("draw") / 2.0**64 + 0.5
    return (
        rows.join(F.broadcast(counts_df), "lang")
        .where(quantile * F.col("rows") <= 1.2 * quota + 20)
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= quota)
    )


def _build_training_examples(sample_df: DataFrame) -> DataFrame:
    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, features, values = ngram_vectors(texts)[0]
        to_list_array = partial(pa.ListArray.from_arrays, offsets.astype(np.int32))
        return make_struct_array(
            features=to_list_array(features.astype(np.int32)),
            values=to_list_array(values),
        )

    excerpts = (
        F.expr(
            f"substr(text, 1 + pmod(hash(draw, {n}), greatest(length(text) - {n}, 1)), {n})"
        )
        for n in _EXCERPT_CHARS
    )
    augmented_df = sample_df.select(
        "lang", "draw", F.posexplode(F.array(F.col("text"), *excerpts))
    )
    vector = make_text_udf(vectorize, "features array<int>, values array<double>")(
        "col"
    )
    return augmented_df.withColumn("vector", vector).select(
        "lang", "draw", "pos", "vector.*"
    )


def _fit_svms(
    examples_df: DataFrame,
    class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]],
    cost: float,
) -> list[np.ndarray]:
    """Fit one binary SVM per pair of language groups and return the weights in the same order."""
    if not class_pairs:
        return []
    assignments = [
        {"machine": svm_id, "lang": lang, "sign": sign}
        for svm_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for lang in languages
    ]

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("draw", "lang", "pos")])
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        offsets = lengths_to_offsets(features.value_lengths().to_numpy())
        rows = svm.SparseRows(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        )
        weights = svm.fit(rows, table["sign"].to_pylist(), 2**_FEATURE_BITS, cost)
        weight_bytes = weights.astype("f4").tobytes()
        return pa.table({"machine": table["machine"][:1], "weights": [weight_bytes]})

    weights_df = (
        examples_df.join(
            examples_df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments)),
            "lang",
        )
        .groupBy("machine")
        .applyInArrow(fit_group, "machine bigint, weights binary")
    )
    return [np.frombuffer(weights, "f4") for _, weights in sorted(weights_df.collect())]


def ngram_vectors(
    texts: pa.Array, chunk_chars: int = 2 * SUB_BATCH_BYTES
) -> tuple[svm.SparseRows, np.ndarray]:
    """Return the square roots of each text's n-gram frequencies and a mask of texts with letters."""
    chunk_counts = starmap(_count_ngrams, _iter_letter_chunks(texts, chunk_chars))
    keys, counts = reduce(_merge_counts, chunk_counts)
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    totals = np.add.reduceat(counts, offsets[:-1])
    values = np.sqrt(counts / np.repeat(totals, np.diff(offsets)))
    features = (keys & (2**_FEATURE_BITS - 1)).astype(np.intp)
    return svm.SparseRows(offsets, features, values), totals > len(_HASH_MULTIPLIERS)


def _iter_letter_chunks(
    texts: pa.Array, chunk_chars: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of letter code points and their text indices.

    Chunks overlap to provide one element of context at each end. Each run of non-letters collapses
    to a single 0, which also marks the start and end of a text.
    """
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    padded = [*(f" {_lower_case(text)} " for text in encoded), " "]
    joined = "".join(padded)
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    letters = rows = np.zeros(1, np.uint32)
    for start in range(0, len(joined), chunk_chars):
        code_points = np.frombuffer(
            joined[start : start + chunk_chars].encode("utf-32-le"), "<u4"
        )
        code_points = code_points * np.strings.isalpha(code_points.view("<U1"))
        lengths = np.diff(offsets.clip(start, start + len(code_points)))
        text_ids = np.repeat(np.arange(len(padded), dtype=np.uint32), lengths)
        keep = np.logical_or(code_points, np.append(letters[-1], code_points[:-1]))
        keep |= text_ids != np.append(rows[-1], text_ids[:-1])
        keep[0] |= start == 0
        letters = np.append(letters[-2:], code_points[keep])
        rows = np.append(rows[-2:], text_ids[keep])
        yield letters, rows


def _lower_case(text: bytes) -> str:
    """Decode text and lowercase it in chunks, as ``str.lower`` allocates 12 bytes per character."""
    return _TEXT_CHUNK_PATTERN.sub(
        lambda match: match[0].lower(), text.decode(errors="replace")
    )


def _count_ngrams(letters: np.ndarray, rows: np.ndarray) -> NgramCounts:
    key_prefixes = rows[1:-1] << _FEATURE_BITS
    hashes = np.uint32(1)
    keys = []
    for code_points, multiplier in zip(
        (letters[1:-1], letters[2:], letters[:-2]), _HASH_MULTIPLIERS
    ):
        hashes = (hashes + code_points) * multiplier
        keys.append(key_prefixes | hashes >> (32 - _FEATURE_BITS))
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _merge_counts(one: NgramCounts, other: NgramCounts) -> NgramCounts:
    keys, counts = map(np.concatenate, zip(one, other))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.families:
        vectors, has_letter = ngram_vectors(texts)
        family_ids, family_margins = svm.predict_one_vs_one(
            vectors, model.between, len(model.families)
        )
        for family_id in np.unique(family_ids[has_letter]):
            in_family = has_letter & (family_ids == family_id)
            languages = model.families[family_id]
            lang_ids, lang_margins = svm.predict_one_vs_one(
                vectors.where(in_family), model.within[family_id], len(languages)
            )
            labels[in_family] = np.array(languages, object)[lang_ids]
            scores[in_family] = _confidence(family_margins[in_family]) * _confidence(
                lang_margins
            )
    return make_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_MARGIN_SHARPNESS * margins / 2)) / 2

"""Detect each file's licence from its own text, falling back to the nearest ancestor licence file."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktill.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    chunk_by_size,
    expand_ranges,
    make_struct_array,
)
from clicktill.llm.documents import DOC_KEY, doc_key
from clicktill.llm.words import (
    ALPHANUMERIC_RULE,
    Words,
    iter_word_chunks,
    make_text_udf,
)
from clicktill.sources.scratch import materialize_scratch_table

# SPDX value for a licence that is present but has not been identified.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)^((un)?licen[sc]e|copying|copyright)([-_][^.]*(\.\d+)*)?(\.(md|rst|txt|lesser|lib))?$"
# A sentence is licence-like if at least this fraction of its words is in the template vocabulary.
_MIN_LICENSE_WORD_RATIO = 0.6
_PASSAGES_AT_ONCE, _WORDS_AT_ONCE = 2048, 2**18
_SENTENCE_BREAK, _PARAGRAPH_BREAK = 1, 2


def standard_templates() -> dict[str, list[str]]:
    """Load common licence templates by SPDX identifier, adding each licence's one-line SPDX tag."""
    resource = package_files(__package__).joinpath("license_templates.toml")
    templates = tomllib.loads(resource.read_text(encoding="utf-8"))
    return {
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in templates.items()
    }


def scan_licenses(
    files_df: DataFrame,
    *,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect licences by TF-IDF cosine similarity to ``templates`` and directory inheritance.

    Every sentence, paragraph and run of licence-like sentences is compared, as is the full text,
    so a notice can match anywhere in a file. Among passages that reach ``min_similarity``, the one
    matching the most template text is selected. An unmatched file inherits from the nearest
    directory, its own or an ancestor, that has a LICENSE or COPYING file. An unmatched licence
    file propagates ``NOASSERTION``, overriding any licence higher in the tree.

    Returns one row per input row with its id, path, ``license``, ``similarity``, ``origin``
    (``own``, ``inherited`` or ``none``), source ``license_path`` and ``doc_key``. Null and empty
    texts never match, long texts are not truncated, and null paths are excluded from inheritance.
    Licence files in the same directory are ranked by similarity, then by path; ties between
    templates resolve in template order. Duplicate rows get identical results, and empty input
    gives empty output.
    """
    index = _TemplateIndex(standard_templates() if templates is None else templates)
    match_udf = make_text_udf(
        partial(_best_matches, index, min_similarity),
        "license string, similarity double",
    )
    path_parts = F.filter(F.split(path_col, r"[/\\]"), lambda part: ~part.isin("", "."))
    scanned_df = materialize_scratch_table(
        files_df.select(
            doc_key(id_col, text_col).alias(DOC_KEY),
            F.col(path_col).alias("path"),
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            F.try_element_at(path_parts, F.lit(-1))
            .rlike(_LICENSE_FILE)
            .alias("is_license_file"),
            match_udf(text_col).alias("match"),
        )
    )
    license_name = F.coalesce(
        "match.license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    own_license = F.struct(
        license_name.alias("license"),
        "match.similarity",
        F.col("path").alias("license_path"),
    )
    scanned_df = scanned_df.withColumn(
        "own", F.when(license_name.isNotNull(), own_license)
    )
    resolved_license = F.coalesce("own", "inherited")
    origin = F.when(F.isnotnull("own"), "own").when(
        F.isnotnull("inherited"), "inherited"
    )
    return scanned_df.join(
        _resolve_inherited_licenses(scanned_df), "directory", "left"
    ).select(
        F.col(DOC_KEY)["id"].alias(id_col),
        F.col("path").alias(path_col),
        resolved_license["license"].alias("license"),
        resolved_license["similarity"].alias("similarity"),
        origin.otherwise("none").alias("origin"),
        resolved_license["license_path"].alias("license_path"),
        DOC_KEY,
    )


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Resolve each directory's licence. Ancestors are exploded per directory, not per file."""
    sort_key = F.struct(-F.zeroifnull("own.similarity"), "path", "own.license")
    declared = scanned_df.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    declared = materialize_scratch_table(
        declared.agg(F.min_by("own", sort_key).alias("declared"))
    )
    ancestors_df = (
        scanned_df.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    )
    nearest_license = F.max_by("declared", "depth").alias("inherited")
    return materialize_scratch_table(
        ancestors_df.join(declared, "ancestor")
        .groupBy("directory")
        .agg(nearest_license)
    )


class _TemplateIndex:
    """Inverted index from terms to templates, with L2-normalised TF-IDF weights.

    Document frequency is computed over the templates, so a file's match never depends on other
    files. All out-of-vocabulary words map to one extra term, which has the highest IDF.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        names = [name for name, texts in templates.items() for _ in texts]
        if not names:
            raise ValueError("there must be at least one template")
        words = Words(
            pa.array([t for texts in templates.values() for t in texts]),
            ALPHANUMERIC_RULE,
        )
        codes, self.vocabulary = words.encoded()
        template_ids, terms, frequencies = _term_frequencies(codes, words.counts)
        self.names = pa.array(names)
        self._counts = np.bincount(terms, minlength=len(self.vocabulary) + 1)
        self._idf = 1 + np.log((1 + len(names)) / (1 + self._counts))
        weights = frequencies * self._idf[terms]
        self.norms = np.sqrt(np.bincount(template_ids, weights**2, len(names)))
        term_order = np.argsort(terms, kind="stable")
        self._firsts = lengths_to_offsets(self._counts)
        self._owners, self._weights = (
            template_ids[term_order],
            (weights / self.norms[template_ids])[term_order],
        )

    def nearest(
        self,
        passage_ids: np.ndarray,
        terms: np.ndarray,
        frequencies: np.ndarray,
        least: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (passage, best template, cosine similarity) scoring at least ``least``."""
        weights = frequencies * self._idf[terms]
        lengths = np.bincount(passage_ids)
        squared_norms = np.bincount(passage_ids, weights**2)
        offsets = lengths_to_offsets(lengths)
        num_templates = len(self.names)
        # Prune passages: cosine similarity cannot exceed the in-vocabulary norm over the full norm.
        vocab_squared_norms = np.bincount(
            passage_ids, weights**2 * (terms < len(self.vocabulary))
        )
        candidates = np.flatnonzero(vocab_squared_norms >= least**2 * squared_norms)
        for batch in np.array_split(
            candidates, len(candidates) // _PASSAGES_AT_ONCE + 1
        ):
            batch_rows, entries = expand_ranges(offsets[batch], lengths[batch])
            query_terms = terms[entries]
            entry_indices, postings = expand_ranges(
                self._firsts[query_terms], self._counts[query_terms]
            )
            products = weights[entries][entry_indices] * self._weights[postings]
            flat_indices = (
                batch_rows[entry_indices] * num_templates + self._owners[postings]
            )
            dot_products = np.bincount(
                flat_indices, products, len(batch) * num_templates
            ).reshape(-1, num_templates)
            similarities = (
                dot_products / np.sqrt(squared_norms[batch])[:, None]
            ).round(9)
            is_match = similarities.max(axis=1) >= least
            yield batch[is_match], similarities[is_match].argmax(axis=1), similarities[
                is_match
            ].max(axis=1)


def _term_frequencies(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sparse (passage, word, 1 + log count) arrays for consecutive passages."""
    if len(lengths) > 1:
        codes = np.repeat(np.arange(len(lengths)) << 32, lengths) | codes
    keys = np.sort(codes)
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts].astype(np.int64)
    return keys >> 32, keys & 0xFFFFFFFF, 1 + np.log(counts)


def _classify_breaks(words: Words) -> np.ndarray:
    """Return the break type before each word, or 0 within a sentence."""
    raw = np.frombuffer(words.raw, np.uint8)
    full_stops = np.flatnonzero((raw[:-1] == ord(".")) & (raw[1:] == ord(" ")))
    line_starts = np.searchsorted(words.starts, np.flatnonzero(raw == ord("\n")))
    breaks = np.zeros(len(words) + 1, np.uint8)
    breaks[np.searchsorted(words.starts, full_stops)] = breaks[line_starts] = (
        _SENTENCE_BREAK
    )
    breaks[line_starts[~run_start_mask(line_starts)]] = _PARAGRAPH_BREAK
    return breaks[:-1]


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded words, their break types and each text's word offset.

    Break types come from :func:`_classify_breaks`. The result takes five bytes per word.
    """
    encoded, breaks, counts = [], [], 0
    for _, words in iter_word_chunks(texts, ALPHANUMERIC_RULE):
        encoded.append(pa.DictionaryArray.from_arrays(*words.encoded()))
        breaks.append(_classify_breaks(words))
        counts += words.counts
    return pa.concat_arrays(encoded), np.concatenate(breaks), lengths_to_offsets(counts)


def _iter_passages(
    breaks: np.ndarray, text_offsets: np.ndarray, in_vocab: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield passage start offsets and lengths in bounded batches.

    Texts are segmented four ways: full text, paragraphs, licence-like sentence runs and sentences.
    """
    num_words = len(breaks)
    is_text_start = np.zeros(num_words, bool)
    is_text_start[text_offsets[text_offsets < num_words]] = True
    sentence_starts = np.flatnonzero(is_text_start | (breaks >= _SENTENCE_BREAK))
    in_vocab_counts = np.add.reduceat(in_vocab, sentence_starts, dtype=np.int32)
    is_license_like = in_vocab_counts >= _MIN_LICENSE_WORD_RATIO * np.diff(
        sentence_starts, append=num_words
    )
    for split_mask in (
        False,
        breaks[sentence_starts] == _PARAGRAPH_BREAK,
        run_start_mask(is_license_like),
        True,
    ):
        starts = sentence_starts[is_text_start[sentence_starts] | split_mask]
        lengths = np.diff(starts, append=num_words)
        for batch in chunk_by_size(lengths, _WORDS_AT_ONCE):
            yield starts[batch], lengths[batch]


def _best_matches(index: _TemplateIndex, least: float, texts: pa.Array) -> pa.Array:
    words, breaks, text_offsets = _tokenize(texts)
    codes = words.indices.to_numpy()
    oov_term = len(index.vocabulary)
    term_by_code = (
        pc.index_in(words.dictionary, index.vocabulary).fill_null(oov_term).to_numpy()
    )
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for starts, lengths in _iter_passages(
        breaks, text_offsets, (term_by_code < oov_term)[codes]
    ):
        batch_codes = codes[starts[0] : starts[-1] + lengths[-1]]
        passage_ids, word_codes, frequencies = _term_frequencies(batch_codes, lengths)
        for matched_ids, *match in index.nearest(
            passage_ids, term_by_code[word_codes], frequencies, least
        ):
            candidates.append(
                (
                    np.searchsorted(text_offsets, starts[matched_ids], "right") - 1,
                    *match,
                )
            )
    text_ids, template_ids, similarities = map(np.concatenate, zip(*candidates))

    # Weight by template norm so a long licence outranks the "all rights reserved" often above it.
    order = np.lexsort(
        (template_ids, -(similarities**4) * index.norms[template_ids], text_ids)
    )
    best_indices = order[run_start_mask(text_ids[order])]
    match_indices = np.full(len(texts), -1)
    match_indices[text_ids[best_indices]] = best_indices
    matches = make_struct_array(
        license=index.names.take(template_ids), similarity=similarities
    )
    return matches.take(pa.array(match_indices, mask=match_indices < 0))

"""Token counting for a unigram tokenizer (Kudo, 2018) without materializing the tokens."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicktill.llm.documents import with_derived_columns
from clicktill.llm.words import make_text_udf

# The unigram space marker, and the penalty subtracted from the lowest score for unknown pieces.
SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 64
_CHUNK_CHARS = 2**16


def mark_spaces(text: str) -> str:
    """Prepend a space to non-empty text and replace every space with :data:`SPACE_MARK`."""
    return text and f" {text}".replace(" ", SPACE_MARK)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces with their log-probabilities, and the text normaliser to apply first.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalise: Callable[[str], str] = mark_spaces


def read_vocabulary(path: str, *, scores_are_ranks: bool = False) -> UnigramVocabulary:
    """Load the non-special pieces and the normaliser from a SentencePiece model file.

    BPE models store merge ranks instead of log-probabilities. For those, set ``scores_are_ranks``
    to score each piece by applying Zipf's law to its id. The counts then match a unigram tokenizer
    with the same pieces, and only approximate the BPE model's own counts.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused

    def zipf_score(piece_id: int) -> float:
        # Multiples of 1/256 sum without rounding error, so ties do not depend on text position.
        return -round(256 * math.log((piece_id + 1) * math.log(len(ids)))) / 256

    score_fn = zipf_score if scores_are_ranks else model.get_score
    scores = {
        model.id_to_piece(i): score_fn(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    byte_fallback = any(map(model.is_byte, ids))
    return UnigramVocabulary(scores, byte_fallback, lambda text: model.normalize(text))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the best-scoring segmentation of the whole text.

    Ties are broken as in the SentencePiece and Hugging Face decoders: among equal-scoring paths to
    a position, the one with the longest last piece wins. Scores are summed in double precision. BOS
    and EOS tokens are not counted, and special token strings are treated as plain text. Null and
    empty texts have 0 tokens. Rows are independent, so duplicates get identical counts and empty
    input produces empty output.
    """
    counter = _PieceCounter(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter.count(text or "") for text in texts.to_pylist()], pa.int64()
        )

    token_count = make_text_udf(count_batch, "bigint")(F.make_valid_utf8(text_col))
    return with_derived_columns(
        docs, token_count, lambda n_tokens: {"n_tokens": n_tokens}
    )


class _PieceCounter(dict):
    """A bounded cache of piece counts per word, computed on first access."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        scores = vocabulary.scores
        if SPACE_MARK not in scores:
            raise ValueError(f"the vocabulary has no piece {SPACE_MARK} for a space")
        self._normalise = vocabulary.normalise
        self._byte_fallback = vocabulary.byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._states = max(map(len, scores)) + 1
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        # Words can be segmented independently unless a piece crosses a word boundary.
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores)
        word_pattern = f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+"
        self._word = re.compile("(?s).+" if spans_words else word_pattern)

    def count(self, text: str) -> int:
        normalised = self._normalise(text)
        total = 0
        start = 0
        while start < len(normalised):
            end = self._word.match(
                normalised, min(start + _CHUNK_CHARS, len(normalised) - 1)
            ).end()
            total += sum(
                map(self.__getitem__, self._word.findall(normalised, start, end))
            )
            start = end
        return total

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Return the piece count of the best segmentation, tracking scores and counts but no path.

        The automaton yields matches by end position, longest first, and only a strictly better
        score replaces an earlier one. Lookback is bounded by the longest piece, so states are
        stored in a ring buffer of that size regardless of word length.
        """
        matches = self._pieces.iter(word)
        unk_score = self._unknown_score
        if not self._alphabet.issuperset(word):
            unk_matches = (
                (i, (1, unk_score))
                for i, char in enumerate(word)
                if char not in self._alphabet
            )
            matches = heapq.merge(matches, unk_matches, key=itemgetter(0))
        num_states = self._states
        best_scores = [0.0] * num_states
        counts = [0] * num_states
        prev_pos, last_unk_pos = -1, None
        for pos, (length, score) in matches:
            slot = pos % num_states
            path_score = best_scores[slot - length] + score
            if pos > prev_pos or path_score > best_scores[slot]:
                num_tokens = 1
                if score == unk_score:
                    follows_unk = pos - 1 == last_unk_pos
                    num_tokens = (
                        len(word[pos].encode())
                        if self._byte_fallback
                        else int(not follows_unk)
                    )
                    last_unk_pos = pos
                best_scores[slot], counts[slot], prev_pos = (
                    path_score,
                    counts[slot - length] + num_tokens,
                    pos,
                )
        return counts[prev_pos % num_states]

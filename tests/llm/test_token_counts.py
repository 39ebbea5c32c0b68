"""Test token counts against the Unigram model from the tokenizers library."""

import json
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicktill.llm.queries import VOCABULARY_FILE, document_tokens
from clicktill.llm.token_counts import (
    SPACE_MARK,
    UnigramVocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def reference_token_counts(vocabulary, texts):
    pieces = [("<unk>", 0.0), *vocabulary.scores.items()]
    pieces += [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    model = dict(
        type="Unigram", unk_id=0, vocab=pieces, byte_fallback=vocabulary.byte_fallback
    )
    tokenizer = Tokenizer.from_str(json.dumps({"version": "1.0", "model": model}))
    normalized_texts = [vocabulary.normalise(text or "") for text in texts]
    return [len(encoding) for encoding in tokenizer.encode_batch(normalized_texts)]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "letters", ["abc", f"abc{SPACE_MARK}"], ids=["in words", "across words"]
)
def test_score_ties_and_unknown_characters(spark, letters, byte_fallback):
    rng = random.Random(9)
    pieces = ["".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(40)]
    pieces += [SPACE_MARK, SPACE_MARK * 2, f"{SPACE_MARK}a", "a", "b", "éa"]
    # Base scores mostly on piece length so that many segmentations tie.
    scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbcc é", k=rng.randrange(40))) for _ in range(1500)
    ]
    texts += [*EDGE_CASE_TEXTS, "ab" * 100_000, "  ".join(texts) * 5]
    counts_df = count_tokens(create_documents_df(spark, enumerate(texts)), vocabulary)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(vocabulary, texts))
    )


def test_sample_documents_with_public_vocabulary(spark, samples):
    data_dir = samples / "sf0.001"
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    ids, texts = zip(
        *collect_sorted(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    expected = reference_token_counts(
        read_vocabulary(model_path, scores_are_ranks=True), texts
    )
    assert collect_sorted(document_tokens(spark, str(data_dir))) == list(
        zip(ids, expected)
    )
    bpe_token_count = sum(
        map(len, SentencePieceProcessor(model_file=model_path).encode(list(texts)))
    )
    assert sum(expected) == pytest.approx(bpe_token_count, rel=0.05)


def test_counts_with_stored_scores_match_sentencepiece_unigram(spark, tmp_path):
    # Append a protobuf field that overrides the model type with "unigram".
    model = (
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    (tmp_path / "unigram.model").write_bytes(model)
    rng = random.Random(16)
    syllables = "th er in g s tion é ü ß ж 語 𝔘 . 7".split()
    words = ["a" + "".join(rng.choices(syllables, k=4)) for _ in range(3000)]
    texts = [" ".join(words[n : n + 3]) for n in range(len(words))]
    expected = map(len, SentencePieceProcessor(model_proto=model).encode(texts))
    vocabulary = read_vocabulary(str(tmp_path / "unigram.model"))
    counts_df = count_tokens(create_documents_df(spark, enumerate(texts)), vocabulary)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    vocabulary = UnigramVocabulary({SPACE_MARK: -1.0, "a": -1.0})
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "aa"), (1, "aa"), (None, None)]), "n_tokens"
    )
    counts_df = count_tokens(docs, vocabulary)
    assert counts_df.columns == docs.columns
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (1, 3),
        (1, 3),
        (None, 0),
    ]
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []

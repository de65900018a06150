"""Word-level language identification with a linear-chain conditional random field.

A word's features are its byte prefixes, suffixes and n-grams, and the languages whose lexicon
contains it. Learned transition weights propagate context, so ambiguous words take the language of
their neighbours, and a language switch requires evidence from several words.

Language labels are per document rather than per word, so training splices runs of words from
different documents into synthetic code-switched sequences with known labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from wordprior.llm import batches
from wordprior.llm.chains import forward_backward
from wordprior.llm.steps import map_chunks
from wordprior.runtime import broadcast_if_small, materialize_with_metrics

UNDETERMINED = "und"
SAMPLE_DOCS = 4000
PASSAGE_CHARS = 500

_FEATURE_BITS = 16
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)
_CHAIN_WORDS = 48
_MEAN_RUN_WORDS = 24
_CHAINS_PER_STEP = 64
_N_STEPS = 150
_LEARNING_RATE = 0.15
_PIECE_BYTES = 3 << 20
_SEGMENT = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})


class _WordSpans(NamedTuple):
    """Word spans in a batch of lowercased texts: runs of ASCII letters and non-ASCII characters."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> _WordSpans:
        return _WordSpans(
            self.data, self.starts[indices], self.ends[indices], self.hashes[indices]
        )


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights, one row per language, and a ``lexicon`` of the sorted hashes of known words."""

    languages: list[str]
    feature_weights: np.ndarray
    lexicon: np.ndarray
    listed_in: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def score(
        self, features: np.ndarray, word_idx: np.ndarray, in_lexicon: np.ndarray
    ) -> np.ndarray:
        """Compute each word's log potential per language from its hashed and lexicon features."""
        sums = [
            np.bincount(word_idx, row[features], len(in_lexicon))
            for row in self.feature_weights
        ]
        return (np.column_stack(sums) + in_lexicon @ self.lexicon_weights).astype(
            np.float32
        )


def fit_language_model(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, passage_chars: int = PASSAGE_CHARS
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows that lack either or have no words.

    Samples at most ``sample_docs`` distinct texts, with an equal quota of at least one per language,
    and takes a passage of ``passage_chars`` from each. Both are selected by text hash, so the model
    does not depend on partitioning. If there are no valid rows, the model has no languages.
    """
    sample = _sample_training_docs(docs, sample_docs, passage_chars)
    words, bounds, _ = _find_words(sample["passage"].combine_chunks())
    labels = np.repeat(sample["lang"].to_numpy(), np.diff(bounds))
    languages = sorted(set(labels))
    labels = pc.index_in(
        pa.array(labels, pa.string()), pa.array(languages, pa.string())
    ).to_numpy()

    lexicon, lexicon_idx = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros((len(lexicon), len(languages)), np.int32)
    np.add.at(counts, (lexicon_idx, labels), 1)
    model = LanguageModel(
        languages,
        np.zeros((len(languages), 1 << _FEATURE_BITS)),
        lexicon,
        counts > 0,
        *np.zeros((2, len(languages), len(languages))),
    )
    if len(languages) > 1:
        # Use leave-one-out counts; otherwise every training word would be in its language's lexicon.
        in_lexicon = counts[lexicon_idx] > np.eye(len(languages), dtype=bool)[labels]
        _train(model, words, labels, in_lexicon)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments``, using the full ``text`` as the only input.

    ``lang_pred`` is the language with the largest expected fraction of words (the first on ties),
    and ``score`` is that fraction. A segment is a run of words with the same most likely ``lang``,
    from ``start`` to ``end`` in code points. Null texts and texts without letters get ``und``, score
    0 and no segments, as do all texts if the model has no languages. Rows are independent.
    """
    output_fields = {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "segments": pa.list_(_SEGMENT),
    }
    chunk_bytes = _PIECE_BYTES * 4 // max(len(model.languages), 4)
    return map_chunks(
        docs,
        ["text"],
        lambda texts: _identify_batch(texts, model),
        output_fields,
        chunk_bytes,
    )


def _sample_training_docs(
    docs: DataFrame, sample_docs: int, passage_chars: int
) -> pa.Table:
    valid_docs = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length("text") - passage_chars + 1, lit(1))).cast(
        "int"
    )
    passages = valid_docs.select(
        "lang",
        text_hash.alias("draw"),
        substring("text", start + 1, passage_chars).alias("passage"),
    )
    lang_counts = passages.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    lang_counts, metrics = materialize_with_metrics(lang_counts, n_languages=count("*"))
    quota = max(sample_docs // max(metrics["n_languages"], 1), 1)
    # Prefilter to about twice the quota to limit how many rows a task sorts per language.
    prefilter = (col("draw") / 2.0**64 + 0.5) * col("n_texts") <= 2 * quota + 20
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    candidates = (
        passages.join(broadcast_if_small(lang_counts), "lang")
        .where(prefilter)
        .distinct()
    )
    sample = candidates.withColumn("turn", rank).where(col("turn") <= quota).toArrow()
    return sample.sort_by([("lang", "ascending"), ("turn", "ascending")])


def _train(
    model: LanguageModel, words: _WordSpans, labels: np.ndarray, in_lexicon: np.ndarray
) -> None:
    """Maximize the conditional log likelihood with AdaGrad, splicing new sequences at each step."""
    rng = np.random.default_rng(0)
    n_languages = len(model.languages)
    n_words = _CHAINS_PER_STEP * _CHAIN_WORDS
    lengths = np.full(_CHAINS_PER_STEP, _CHAIN_WORDS)
    transition_idx = np.flatnonzero(np.arange(n_words) % _CHAIN_WORDS)
    parameters = model.feature_weights, model.lexicon_weights, model.transitions
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(_N_STEPS):
        run_ids = np.cumsum(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
        run_offsets = rng.integers(len(labels), size=run_ids[-1] + 1)
        sample_idx = (run_offsets[run_ids] + np.arange(n_words)) % len(labels)
        features, word_idx = _extract_features(words.take(sample_idx))
        scores = model.score(features, word_idx, in_lexicon[sample_idx])
        marginals, expected_transitions = forward_backward(
            scores, model.transitions, lengths
        )
        targets = np.eye(n_languages)[labels[sample_idx]]
        residuals = targets - marginals
        gradients = (
            np.stack(
                [
                    np.bincount(features, r[word_idx], 1 << _FEATURE_BITS)
                    for r in residuals.T
                ]
            ),
            in_lexicon[sample_idx].T @ residuals,
            targets[transition_idx - 1].T @ targets[transition_idx]
            - expected_transitions,
        )
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)


def _find_words(texts: pa.Array) -> tuple[_WordSpans, np.ndarray, np.ndarray]:
    """Return the word spans, along with each text's word offsets and byte offsets."""
    data, offsets = batches.flatten_bytes(pc.utf8_lower(texts))
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    starts, ends, bounds = batches.find_spans(is_letter, offsets)
    return (
        _WordSpans(data, starts, ends, batches.hash_spans(data, starts, ends)),
        bounds,
        offsets,
    )


def _extract_features(words: _WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed prefix, suffix and n-gram features, and the word index of each feature."""
    windows = batches.sliding_uint64(words.data)
    sizes = words.ends - words.starts
    word_idx, byte_idx = batches.expand_indices(sizes)
    word_windows = windows[words.starts[word_idx] + byte_idx]
    remaining = sizes[word_idx] - byte_idx
    groups = []
    for n in _AFFIX_BYTES:
        eligible_idx = np.flatnonzero(sizes >= n)
        groups.append((eligible_idx, windows[words.starts[eligible_idx]], n))
        groups.append((eligible_idx, windows[words.ends[eligible_idx] - n], n))
    for n in _NGRAM_BYTES:
        groups.append((word_idx[remaining >= n], word_windows[remaining >= n], n))
    keys = [
        (raw << np.uint64(64 - 8 * n)) + np.uint64(i)
        for i, (_, raw, n) in enumerate(groups)
    ]
    features = batches.mix64(np.concatenate(keys)) >> np.uint64(64 - _FEATURE_BITS)
    return features.view(np.int64), np.concatenate(
        [indices for indices, _, _ in groups]
    )


def _score_words(words: _WordSpans, model: LanguageModel) -> np.ndarray:
    """Return the log potentials of all words, scoring each distinct word only once."""
    encoded = pa.array(words.hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_idx = np.empty(len(encoded.dictionary), np.int64)
    distinct_idx[codes] = np.arange(len(codes))
    distinct = words.take(distinct_idx)
    lexicon_idx = model.lexicon.searchsorted(distinct.hashes).clip(
        max=len(model.lexicon) - 1
    )
    in_lexicon = (
        model.listed_in[lexicon_idx]
        & (model.lexicon[lexicon_idx] == distinct.hashes)[:, None]
    )
    return model.score(*_extract_features(distinct), in_lexicon).take(codes, axis=0)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    is_scorable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    words, bounds, offsets = _find_words(pc.if_else(is_scorable, texts, ""))
    lengths, marginals = np.diff(bounds), np.zeros((0, 1))
    if lengths.any():
        marginals, _ = forward_backward(
            _score_words(words, model), model.transitions, lengths
        )
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    expected_counts = np.column_stack(
        [np.bincount(text_idx, column, len(texts)) for column in marginals.T]
    )
    predictions = np.where(
        lengths > 0, expected_counts.argmax(axis=1), len(model.languages)
    )
    score = np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1.0)

    labels = marginals.argmax(axis=1)
    runs = batches.find_run_bounds(text_idx * len(lang_names) + labels)
    continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
    text_start, start, end = (
        byte_pos - continuations.searchsorted(byte_pos)
        for byte_pos in (
            offsets[text_idx[runs[:-1]]],
            words.starts[runs[:-1]],
            words.ends[runs[1:] - 1],
        )
    )
    fields = [start - text_start, end - text_start, lang_names.take(labels[runs[:-1]])]
    segments = pa.StructArray.from_arrays(fields, type=_SEGMENT)
    segments_per_text = batches.to_list_array(segments, runs.searchsorted(bounds))
    return [lang_names.take(predictions), pa.array(score), segments_per_text]

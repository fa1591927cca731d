"""Detect toxic sentences from document-level labels using multiple-instance learning.

A logistic model predicts each sentence's toxicity probability from hashed word and stem features. A document is
non-toxic only if all its sentences are, so its score is their noisy-or, ``1 - prod(1 - p)`` (Viola, Platt and Zhang,
NIPS 2005). Training maximises the likelihood of the document labels under that score. One toxic sentence accounts for
a toxic label, so the document's other sentences are not penalised and no sentence-level labels are needed.

Weights are non-negative, so polite words cannot offset an insult in the same sentence. During training, each sentence
has a small baseline probability that absorbs toxic labels no word explains. Scoring excludes this baseline, since
documents would otherwise be flagged for length alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, octet_length

from loanlake.llm import arrays
from loanlake.llm.corpus import (
    select_texts_with_hash,
    limit_arrow_batch_size,
    select_texts,
    valid_utf8_or_empty,
)
from loanlake.operators.joins import salted_join, source_partition
from loanlake.sources.storage import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 16 << 20

FEATURES = 1 << 22
STEM_BYTES = (4, 5, 6, 7)
STEPS = 80
LEARNING_RATE = 0.4

# Regularisation against overfitting to words that appear in toxic texts by chance: an elastic-net penalty on the
# weights, and the minimum number of toxic texts a feature must occur in.
PENALTY = 0.5
L2_PENALTY = 0.2
MIN_TOXIC_TEXTS = 3

_SENTENCE_ENDS = arrays.build_byte_mask(rb"[.!?\n]")


class SentenceBatch(NamedTuple):
    """A batch of texts split into sentences and words.

    ``features`` has one row per feature type and one column per term, and ``codes`` maps each word to its term. For
    each sentence, ``firsts`` holds its first word index, ``starts`` its byte offset, and ``owners`` its text index.
    """

    features: np.ndarray
    codes: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    text_count: int

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return ``-log(1 - p)`` for each sentence, which turns the noisy-or into a sum."""
        weight_sums = np.add.reduceat(
            weights[self.features].sum(axis=0)[self.codes], self.firsts
        )
        return np.logaddexp(0.0, bias + weight_sums.astype(np.float64))

    def excess_hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each sentence's hazard minus the bias-only baseline."""
        return self.hazards(weights, bias) - np.logaddexp(0.0, bias)

    def per_text(self, hazards: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, hazards, self.text_count).astype(np.float64)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model, stored as the bias and the indexes and values of the non-zero weights."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def dense_weights(self) -> np.ndarray:
        dense = np.zeros(FEATURES, np.float32)
        dense[self.features] = self.weights
        return dense

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. Null texts and texts with no weighted features score 0 at any length."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = self.dense_weights()
            for batch in batches:
                hazards = [
                    sentences.per_text(sentences.excess_hazards(weights, self.bias))
                    for sentences in _iter_sentence_batches(batch)
                ]
                yield pa.array(_hazard_to_probability(np.concatenate([[], *hazards])))

        return toxicity(coalesce(text, lit("")))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    A single task fits the model on full texts sampled by hash. The sample is capped at ``max_rows`` and ``max_bytes``,
    with half of each limit per class, and reweighted to the original class distribution. Null ids and labels are
    ignored. Duplicate texts count once, as toxic if any of them is. With no toxic examples, every text scores 0.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    doc_sizes = select_texts_with_hash(docs).select(
        "doc_id", "text_hash", octet_length("text").alias("size")
    )
    labelled = salted_join(doc_sizes, doc_labels, ["doc_id"], source_partition())
    labelled = materialize(
        labelled.groupBy("text_hash", "size").agg(F.max("toxic").alias("toxic"))
    )

    examples = []
    for label, label_count in labelled.groupBy("toxic").count().collect():
        eligible = labelled.filter(
            (col("toxic") == label) & (col("size") <= max_bytes // 2)
        )
        candidates = eligible.orderBy("text_hash").limit(max_rows // 2).toArrow()
        sampled_hashes = candidates["text_hash"].to_numpy()[
            np.cumsum(candidates["size"].to_numpy()) <= max_bytes // 2
        ]
        examples += [
            {
                "text_hash": text_hash,
                "toxic": label,
                "weight": label_count / len(sampled_hashes),
            }
            for text_hash in sampled_hashes
        ]
    if not any(example["toxic"] for example in examples):
        return ToxicityModel(-np.inf, np.empty(0, np.int32), np.empty(0))

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("text_hash")
        model = _fit(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            sample["weight"].to_numpy(),
        )
        return pa.table(
            {
                "bias": [model.bias],
                "features": [model.features],
                "weights": [model.weights],
            }
        )

    examples_df = broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(examples))
    )
    sample = (
        select_texts_with_hash(docs)
        .drop("doc_id")
        .join(examples_df, "text_hash")
        .distinct()
    )
    model_row = (
        sample.groupBy()
        .applyInArrow(fit, "bias double, features array<int>, weights array<double>")
        .first()
    )
    return ToxicityModel(
        model_row.bias,
        np.array(model_row.features, np.int32),
        np.array(model_row.weights),
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity ``score``, which depends only on its text."""
    return limit_arrow_batch_size(select_texts(docs)).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, with all columns. Null texts, empty texts and duplicates are kept."""
    return limit_arrow_batch_size(docs).filter(
        model.score(valid_utf8_or_empty()) < threshold
    )


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return sentences scoring at least ``threshold``: ``doc_id``, ``start`` in code points, ``sentence``, ``score``.

    A sentence runs from its first word up to the first word after a ``.``, ``!``, ``?`` or line break.
    """

    def extract_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = model.dense_weights()
        for batch in arrays.rebatch_by_text_size(batches):
            sentences, (data, offsets) = _split_sentences(
                batch["text"]
            ), arrays.to_ragged_bytes(batch["text"])
            scores = _hazard_to_probability(
                sentences.excess_hazards(weights, model.bias)
            )
            toxic_indexes = np.flatnonzero(scores >= threshold)
            text_indexes, starts = (
                sentences.owners[toxic_indexes],
                sentences.starts[toxic_indexes],
            )
            ends = np.minimum(
                np.append(sentences.starts, len(data))[toxic_indexes + 1],
                offsets[text_indexes + 1],
            )
            toxic_sentences = [
                data[start:end].tobytes().decode().rstrip()
                for start, end in zip(starts, ends)
            ]
            code_point_offsets = arrays.lengths_to_offsets(data >> 6 != 2)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indexes),
                    "start": code_point_offsets[starts]
                    - code_point_offsets[offsets[text_indexes]],
                    "sentence": pa.array(toxic_sentences, pa.string()),
                    "score": scores[toxic_indexes],
                }
            )

    return limit_arrow_batch_size(select_texts(docs)).mapInArrow(
        extract_sentences, "doc_id long, start long, sentence string, score double"
    )


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def _split_sentences(batch: pa.Array) -> SentenceBatch:
    words = arrays.split_words(batch, arrays.NOT_SPACE_OR_PUNCTUATION)
    is_sentence_start = np.zeros(len(words.codes) + 1, bool)
    is_sentence_start[words.offsets] = True
    is_sentence_start[
        np.searchsorted(
            words.starts,
            np.flatnonzero(_SENTENCE_ENDS[arrays.to_ragged_bytes(batch)[0]]),
        )
    ] = True
    first_word_indexes = np.flatnonzero(is_sentence_start[:-1])

    terms = pc.utf8_lower(words.terms.cast(pa.string())).cast(pa.binary())
    feature_hashes = [arrays.hash_values(terms)]
    for length in STEM_BYTES:
        stems = pc.binary_slice(terms, 0, length).dictionary_encode()
        feature_hashes.append(
            arrays.hash_values(stems.dictionary)[stems.indices.to_numpy()]
            >> np.uint64(length)
        )
    feature_indexes = (np.array(feature_hashes) % np.uint64(FEATURES)).astype(np.int32)
    text_indexes = np.searchsorted(words.offsets, first_word_indexes, "right") - 1
    return SentenceBatch(
        feature_indexes,
        words.codes,
        first_word_indexes,
        words.starts[first_word_indexes],
        text_indexes,
        len(batch),
    )


def _iter_sentence_batches(batch: pa.Array) -> Iterator[SentenceBatch]:
    return (
        _split_sentences(batch[row_slice])
        for row_slice in arrays.iter_bounded_slices(
            arrays.to_ragged_bytes(batch)[1], arrays.SLICE_BYTES
        )
    )


def _fit(
    texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Maximise the penalised likelihood of the labels with projected Adam. The last model parameter is the bias."""
    batches = list(_iter_sentence_batches(texts))
    observed_features = np.unique(
        np.concatenate([np.unique(batch.features) for batch in batches])
    )
    batches = [
        batch._replace(
            features=np.searchsorted(observed_features, batch.features).astype(np.int32)
        )
        for batch in batches
    ]
    split_indexes = np.cumsum([batch.text_count for batch in batches])[:-1]
    labelled_batches = list(
        zip(
            batches,
            np.split(labels, split_indexes),
            np.split(sample_weights / sample_weights.min(), split_indexes),
        )
    )

    support = sum(
        _count_toxic_texts_per_feature(batch, batch_labels, len(observed_features))
        for batch, batch_labels, _ in labelled_batches
    )
    upper_bounds = np.where(support >= min(MIN_TOXIC_TEXTS, labels.sum()), np.inf, 0.0)

    parameters = np.append(np.zeros(len(observed_features)), -8.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        gradient = sum(
            _gradient(parameters, *labelled_batch)
            for labelled_batch in labelled_batches
        )
        gradient[:-1] += PENALTY + L2_PENALTY * parameters[:-1]
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1.0)
        )
        np.clip(parameters[:-1], 0.0, upper_bounds, out=parameters[:-1])
    nonzero_indexes = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        float(parameters[-1]),
        observed_features[nonzero_indexes],
        parameters[nonzero_indexes],
    )


def _count_toxic_texts_per_feature(
    batch: SentenceBatch, labels: np.ndarray, feature_count: int
) -> np.ndarray:
    """Count the toxic texts that contain each feature."""
    text_indexes = np.repeat(
        batch.owners, np.diff(batch.firsts, append=len(batch.codes))
    )
    in_toxic_text = labels[text_indexes] == 1
    pairs = np.sort(
        (
            text_indexes[in_toxic_text] * feature_count
            + batch.features[:, batch.codes[in_toxic_text]]
        ).ravel()
    )
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % max(feature_count, 1),
        minlength=feature_count,
    )


def _gradient(
    parameters: np.ndarray,
    batch: SentenceBatch,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    hazards = batch.hazards(parameters, parameters[-1])
    # The loss gradient with respect to a sentence's logit is sentence probability * (1 - label / text score).
    text_grad = sample_weights * (
        1 - labels / np.maximum(_hazard_to_probability(batch.per_text(hazards)), 1e-300)
    )
    sentence_grad = text_grad[batch.owners] * _hazard_to_probability(hazards)
    word_grad = np.repeat(sentence_grad, np.diff(batch.firsts, append=len(batch.codes)))
    term_grad = np.bincount(batch.codes, word_grad, batch.features.shape[1])
    feature_grad = np.bincount(
        batch.features.ravel(),
        np.tile(term_grad, len(batch.features)),
        len(parameters) - 1,
    )
    return np.append(feature_grad, sentence_grad.sum())

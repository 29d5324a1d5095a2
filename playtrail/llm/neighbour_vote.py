"""Score texts by a weighted k-nearest-neighbour vote in a latent semantic analysis (LSA) space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import (
    split_batches_by_size,
    run_start_mask,
    from_binary_array,
    numbered,
    mix64,
    to_binary_array,
)
from playtrail.llm.lots import sample_by_hash
from playtrail.llm.texts import WordIndex, rolling_hashes

# Each word yields two terms: its hash and its word shape. The shape encodes the classes of its first and last
# bytes, its length class, and whether it repeats the previous word or starts a trigram that recurs in the text.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (class_id for class_id, chars in enumerate(_BYTE_CLASSES) if byte in chars),
            5 + (byte > 127),
        )
        for byte in range(256)
    ]
)
_LENGTH_CLASSES = np.array([0, 0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3])
_NUM_WORD_SHAPE_TERMS = 2 * 4 * _NUM_BYTE_CLASSES**2
NUM_TERMS = 1024

_BATCH_ROWS = 128
_EPSILON = 1e-9
# Votes are weighted by cosine similarity raised to this power, so a few close neighbours outweigh many distant ones.
_VOTE_SHARPNESS = 8


@dataclass(frozen=True)
class KnnScorer:
    """A term-to-latent-space projection and the labelled unit vectors in that space. ``fit`` bounds the model size."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> KnnScorer:
        """Fit the scorer on ``labels``, which has a ``doc_id`` and a ``label`` from 0 to 1.

        Terms are weighted by inverse document frequency over all of ``docs``. The latent space and training
        vectors come from at most ``max_labelled`` labelled documents, sampled by id hash. Null labels and
        labels with no matching document are ignored, and multiple labels for the same id are averaged.
        """
        idf = _compute_idf(docs)
        mean_labels = (
            labels.filter(F.col("label").between(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
        )
        sampled_labels = sample_by_hash(
            mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
            "doc_id",
            max_labelled,
        )
        labelled_docs = _select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        vectorized = labelled_docs.mapInArrow(
            _with_term_weights, "doc_id long, label double, terms binary"
        )
        sample = (
            vectorized.groupBy("doc_id", "label")
            .agg(F.max("terms").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )

        term_weights = from_binary_array(sample["terms"], np.float32)[0].reshape(
            -1, NUM_TERMS
        )
        tfidf = _normalize_rows(term_weights * idf)
        components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
        return cls(
            idf[:, None] * components,
            _normalize_rows(tfidf @ components),
            sample["label"].to_numpy(),
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

        The score is the mean label of the nearest neighbours, including ties, weighted by a power of their
        exact cosine similarity. Null texts are treated as empty, and empty texts are similar only to each
        other. A text with no similar neighbour gets the mean label, or 0.5 if there are no training vectors.
        Rows are scored independently, regardless of id. Other columns are ignored, empty input returns no
        rows, and texts are never truncated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, term_weights in _iter_term_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": broadcast_model.value.vote(term_weights),
                    }
                )

        return _select_texts(docs).mapInArrow(
            score_batches, "doc_id long, score double"
        )

    def vote(self, term_weights: np.ndarray) -> np.ndarray:
        """Return the scores for a batch of term vectors."""
        if not len(self.labels):
            return np.full(len(term_weights), 0.5)
        similarities = _normalize_rows(term_weights @ self.projection) @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _EPSILON, _EPSILON
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbour_indices] ** _VOTE_SHARPNESS
        weight_sums, label_sums = (
            np.bincount(rows, values, len(term_weights))
            for values in (weights, weights * self.labels[neighbour_indices])
        )
        return np.divide(
            label_sums,
            weight_sums,
            out=np.full(len(term_weights), self.labels.mean()),
            where=weight_sums > 0,
        ).round(9)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_TERMS`` square-root term frequencies per text. The last term flags texts with no words."""
    words = WordIndex(texts)
    text_bytes = words.texts.data
    row_salts = mix64(np.arange(len(texts)))[words.rows]
    trigram_starts = words.window_starts(3)
    is_repeated = np.zeros(len(words), np.int64)
    trigram_ids = numbered(
        (rolling_hashes(words.hashes, 3) + row_salts)[trigram_starts]
    )[0]
    is_repeated[trigram_starts] = np.bincount(trigram_ids)[trigram_ids] > 1
    is_repeated |= ~run_start_mask(words.hashes + row_salts)
    byte_classes = (
        _BYTE_TO_CLASS[text_bytes[words.first_bytes]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[text_bytes[words.end_bytes - 1]]
    )
    shape_terms = (
        byte_classes * 4
        + _LENGTH_CLASSES.take(words.end_bytes - words.first_bytes, mode="clip")
    ) * 2 + is_repeated
    word_terms = _NUM_WORD_SHAPE_TERMS + (
        words.hashes % np.uint64(NUM_TERMS - _NUM_WORD_SHAPE_TERMS - 1)
    ).astype(np.int64)
    counts = sum(
        np.bincount(words.rows * NUM_TERMS + terms, minlength=len(texts) * NUM_TERMS)
        for terms in (shape_terms, word_terms)
    )
    counts = counts.reshape(-1, NUM_TERMS)
    counts[:, -1] = words.starts == words.ends
    return np.sqrt(counts, dtype=np.float32)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _iter_term_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in split_batches_by_size(batches, "text"):
        for offset in range(0, len(batch), _BATCH_ROWS):
            sub_batch = batch.slice(offset, _BATCH_ROWS)
            yield sub_batch, compute_term_weights(sub_batch["text"])


def _with_term_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, term_weights in _iter_term_batches(batches):
        serialized_weights = to_binary_array(
            term_weights.ravel(), np.arange(len(term_weights) + 1) * NUM_TERMS
        )
        yield batch.select(["doc_id", "label"]).append_column(
            "terms", serialized_weights
        )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for _, term_weights in _iter_term_batches(batches):
            doc_freqs += np.append(
                np.count_nonzero(term_weights, axis=0), len(term_weights)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = _select_texts(docs).mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = np.zeros(NUM_TERMS + 1)
    for term, doc_freq in partial_counts.groupBy("term").sum("holders").collect():
        totals[term] = doc_freq
    return 1 + np.log((1 + totals[NUM_TERMS]) / (1 + totals[:NUM_TERMS]))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > _EPSILON)

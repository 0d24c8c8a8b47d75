"""A small convolutional text classifier over hashed word embeddings (Kim 2014; Svenstrup et al. 2017)."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from droughtmart.llm.arrays import (
    lengths_to_offsets,
    segment_indices,
    reduce_segments,
    mix64,
    sigmoid,
)
from droughtmart.llm.texts import (
    SLICE_BYTES,
    hash_strings,
    iter_slices,
    split_words,
    texts_to_bytes,
    bytes_to_texts,
)

# Each word is embedded in two forms: the full word and its stem. Each form is the minimum of two hashed rows, as in
# a count-min sketch, so a single hash collision with a predictive word does not skew a neutral word's embedding.
_NUM_WORD_FORMS = 2
_STEM_LENGTH = 5
_PUNCTUATION_TO_SPACE = np.array(
    [ord(" ") if chr(byte) in string.punctuation else byte for byte in range(256)],
    np.uint8,
)
_WORD_END = re.compile(rf"[\s{re.escape(string.punctuation)}]|\Z".encode())
_OTHER_PUNCTUATION = "«»“”„‘’‹›¿¡…–—"
# Number of pseudo-documents at the base rate used to smooth each bucket's initial log odds.
_PRIOR_DOCUMENTS = 10
_ATTRIBUTION_ITERATIONS = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    buckets: int = 2**20
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    batch_documents: int = 32
    epochs: int = 2
    least_steps: int = 300
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Tokens:
    """Embedding row indices for a batch of texts. Each text is padded with row 0 so no filter spans two texts."""

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int, padding: int) -> "Tokens":
        data, offsets = texts_to_bytes(texts)
        words = split_words(bytes_to_texts(_PUNCTUATION_TO_SPACE[data], offsets))
        vocab = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OTHER_PUNCTUATION)
        word_hashes = hash_strings(vocab)
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(vocab, 0, _STEM_LENGTH))
        hash_pairs = (
            np.column_stack([word_hashes, mix64(stem_hashes)])
            .view(np.uint32)
            .reshape(-1, _NUM_WORD_FORMS, 2)
        )
        vocab_rows = (1 + hash_pairs % (num_buckets - 1)).astype(np.int32)
        rows = np.zeros(
            (len(words.codes) + padding * len(texts), _NUM_WORD_FORMS, 2), np.int32
        )
        rows[np.arange(len(words.codes)) + padding * segment_indices(words.bounds)] = (
            vocab_rows.take(words.codes, axis=0)
        )
        return cls(rows, lengths_to_offsets(words.counts + padding))


@dataclass(frozen=True)
class ConvNet:
    """A text CNN with embeddings, filters of several widths, global max pooling, ReLU and a sigmoid output.

    ``kernels[offset, input, filter]`` is zero-padded beyond each filter's width, so all widths share one array.
    """

    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def tokens(self, texts: pa.Array) -> Tokens:
        return Tokens.of(texts, len(self.embeddings), len(self.kernels))

    def _responses(self, tokens: Tokens) -> np.ndarray:
        """Compute the activation of each filter (rows) for the window starting at each word (columns)."""
        first, second = (
            self.embeddings.take(tokens.rows[..., hash_idx], axis=0)
            for hash_idx in range(2)
        )
        inputs = np.minimum(first, second).reshape(len(tokens.rows), -1).T
        activations = self.kernels[0].T @ inputs
        for offset in range(1, len(self.kernels)):
            activations[:, :-offset] += self.kernels[offset].T @ inputs[:, offset:]
        # Mask windows that start late in the padding, as they would overlap the next text.
        activations[:, tokens.bounds[1:, None] - np.arange(1, len(self.kernels))] = 0
        return activations

    def _output(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations.T + self.biases, 0)
        return pooled, sigmoid(
            (pooled @ self.weights + self.intercept).astype(np.float64)
        )

    def predict(self, tokens: Tokens) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._output(
            reduce_segments(np.maximum, self._responses(tokens), tokens.bounds)
        )[1]

    def _predict_in_pieces(self, text: pa.Buffer, chunk_bytes: int) -> float:
        """Score a text in word-aligned chunks, which overlap so that max pooling matches the unchunked result."""
        max_width = len(self.kernels)
        start = 0
        maxima = []
        rows = np.zeros((0, _NUM_WORD_FORMS, 2), np.int32)
        while start < len(text):
            end = _WORD_END.search(text, min(start + chunk_bytes, len(text))).end()
            padded = self.tokens(
                pa.array([text[start:end].to_pybytes()], pa.string())
            ).rows
            overlap = rows[max(0, len(rows) - max_width + 1) :]
            rows = np.concatenate(
                [overlap, padded[:-max_width] if end < len(text) else padded]
            )
            if len(rows) >= max_width:
                maxima.append(
                    self._responses(Tokens(rows, lengths_to_offsets([len(rows)]))).max(
                        axis=1, keepdims=True
                    )
                )
            start = end
        return self._output(np.max(maxima, axis=0))[1].item()

    def score(self, texts: pa.Array, chunk_bytes: int = SLICE_BYTES) -> np.ndarray:
        """Tokenize the texts and run ``predict``. Texts longer than ``chunk_bytes`` are convolved in chunks."""
        is_long = pc.greater(pc.binary_length(texts), chunk_bytes).fill_null(False)
        scores = self.predict(self.tokens(pc.if_else(is_long, "", texts)))
        for row in pc.indices_nonzero(is_long).to_pylist():
            scores[row] = self._predict_in_pieces(texts[row].as_buffer(), chunk_bytes)
        return scores

    def gradients(
        self, tokens: Tokens, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss, returning dense gradients, embedding row indices and their gradients.

        Only each filter's argmax window has a gradient, so the backward pass cost is independent of text length.
        """
        activations = self._responses(tokens)
        feature_maps = np.split(activations, tokens.bounds[1:-1], axis=1)
        max_indices = (
            np.array([feature_map.argmax(axis=1) for feature_map in feature_maps])
            + tokens.bounds[:-1, None]
        )
        pooled, predictions = self._output(
            np.take_along_axis(activations, max_indices.T, axis=1)
        )
        error = (predictions - labels) / len(labels)
        pool_grads = error[:, None] * self.weights * (pooled > 0)
        last_indices = tokens.bounds[1:, None, None] - 1
        rows = tokens.rows[
            np.minimum(
                max_indices[:, :, None] + np.arange(len(self.kernels)), last_indices
            )
        ]
        min_embeddings = self.embeddings[rows].min(axis=-2, keepdims=True)
        inputs = min_embeddings.reshape(*rows.shape[:3], -1)
        dense_grads = [
            np.einsum("tf,tfoi->oif", pool_grads, inputs),
            pool_grads.sum(axis=0),
            error @ pooled,
            error.sum(),
        ]
        input_grads = np.einsum("tf,oif->tfoi", pool_grads, self.kernels).reshape(
            min_embeddings.shape
        )
        return (
            dense_grads,
            rows.ravel(),
            (input_grads * (self.embeddings[rows] == min_embeddings)).reshape(
                rows.size, -1
            ),
        )


def _estimate_bucket_log_odds(
    documents: list[np.ndarray], labels: np.ndarray, num_buckets: int, base_rate: float
) -> np.ndarray:
    """Estimate how much each bucket raises the log odds of label 1 in the documents that contain it.

    A single predictive word can explain a document's label, so the label should not be attributed to its other words.
    After a first pass with uniform weights, each bucket is weighted relative to the document's most predictive one.
    """
    negative_counts = np.zeros(num_buckets, np.int32)
    positive_docs = []
    for rows, label in zip(documents, labels, strict=True):
        if label:
            positive_docs.append(np.unique(rows))
        else:
            # NumPy increments a repeated index only once, so this gives document frequency.
            negative_counts[rows] += 1
    negative_term = np.log1p(negative_counts / (_PRIOR_DOCUMENTS * (1 - base_rate)))
    rows, offsets = np.concatenate(positive_docs), lengths_to_offsets(
        [len(rows) for rows in positive_docs]
    )
    weights = np.ones(len(rows))
    for _ in range(_ATTRIBUTION_ITERATIONS):
        log_odds = (
            np.log1p(
                np.bincount(rows, weights, num_buckets) / (_PRIOR_DOCUMENTS * base_rate)
            )
            - negative_term
        )
        weights = np.exp(
            log_odds[rows]
            - reduce_segments(np.maximum, log_odds[rows], offsets)[
                segment_indices(offsets)
            ]
        )
    return log_odds.clip(0)


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ConvNet:
    """Train a network on texts with 0/1 labels, using Adam for the dense parameters and SGD for the embeddings.

    One embedding dimension is initialised to each bucket's log odds ratio, so max pooling selects predictive words
    from the first step. Unless both classes are present, the model predicts the smoothed positive rate, which is
    close to 0 for empty input.
    """
    rng = np.random.default_rng(config.seed)
    max_width = max(config.widths)
    widths = np.repeat(config.widths, config.filters)
    kernel_mask = np.arange(max_width)[:, None, None] < widths
    base_rate = (labels.sum() + 0.01) / (len(labels) + 1)
    model = ConvNet(
        embeddings=np.zeros((config.buckets, config.dimensions), np.float32),
        kernels=np.float32(
            rng.normal(
                0, 0.1, (max_width, _NUM_WORD_FORMS * config.dimensions, len(widths))
            )
            * kernel_mask
        ),
        biases=np.zeros(len(widths), np.float32),
        weights=np.zeros(len(widths), np.float32),
        intercept=np.array(np.log(base_rate / (1 - base_rate)), np.float32),
    )
    if not 0 < labels.sum() < len(labels):
        return model
    encoded = (model.tokens(texts[rows]) for rows in iter_slices(texts))
    documents = [
        rows
        for tokens in encoded
        for rows in np.split(tokens.rows, tokens.bounds[1:-1])
    ]
    model.embeddings[1:, 0] = _estimate_bucket_log_odds(
        documents, labels, config.buckets, base_rate
    )[1:]
    model.kernels[0, :: config.dimensions] += 1 / _NUM_WORD_FORMS

    parameters = [model.kernels, model.biases, model.weights, model.intercept]
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    num_steps = max(
        config.least_steps, config.epochs * len(labels) // config.batch_documents
    )
    batches = np.resize(
        rng.permutation(len(labels)), (num_steps, config.batch_documents)
    )
    for step, batch in enumerate(batches, start=1):
        batch_docs = [documents[index] for index in batch]
        tokens = Tokens(
            np.concatenate(batch_docs),
            lengths_to_offsets([len(rows) for rows in batch_docs]),
        )
        dense_grads, rows, row_grads = model.gradients(tokens, labels[batch])
        dense_grads[0] *= kernel_mask
        lr_decay = 1 - (step - 1) / num_steps
        for parameter, grad, exp_avg, exp_avg_sq in zip(
            parameters, dense_grads, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
            parameter -= (
                lr_decay
                * config.learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / denominator
            )
        np.subtract.at(
            model.embeddings,
            rows[rows > 0],
            np.float32(lr_decay * config.embedding_rate * row_grads[rows > 0]),
        )
    return model

"""A convolutional text classifier in NumPy: hashed embeddings, filters, max pooling and a logit."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.word_hashes import iter_word_spans

_WORDS_PER_STEP = 1 << 13
_COMMON_SHARE = 0.05
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class ConvSettings:
    """Network architecture and training hyperparameters."""

    hash_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.1
    embedding_learning_rate: float = 0.02
    seed: int = 0


class ConvNet:
    """Binary text classifier. Before fitting, it predicts a probability near 0 for every text.

    A word's embedding is the sum of the rows indexed by two hashes of the word and by hashes of its
    affixes. A single collision therefore cannot conflate words, and unseen word forms share rows.
    """

    def __init__(self, settings: ConvSettings = ConvSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self._reach = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # All filters are stored at the maximum width; narrower ones are zero-padded at the end.
        self._mask = (np.arange(self._reach)[:, None] < widths)[:, None, :]
        shape = (self._reach, settings.dimensions, len(widths))
        self.filters = (rng.normal(0, 0.3, shape) * self._mask).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.bias = np.full(1, -20, np.float32)
        # The extra last row stays zero and pads the end of each text.
        self.embeddings = np.zeros(
            (2**settings.hash_bits + 1, settings.dimensions), np.float32
        )

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncation."""
        return self._chances(self._pooled(self._rows(texts)))

    def fit(self, texts: Sequence[str], labels: Sequence[int]) -> "ConvNet":
        """Train with Adagrad on class-balanced mini-batches.

        If the labels contain only one class, the model always predicts that class.
        """
        targets = np.array(labels, np.int64)
        settings = self.settings
        if len(set(labels)) < 2:
            self.bias[:] = 20 if targets.any() else -20
            return self
        encoded = self._rows(texts)
        rng = np.random.default_rng(settings.seed)
        self._initialise(encoded, targets, rng)
        sample_probs = 0.5 / np.bincount(targets)[targets]
        dense_params = (self.filters, self.filter_bias, self.weights, self.bias)
        accumulators = [np.full_like(param, 1e-4) for param in dense_params]
        row_accumulators = np.full(len(self.embeddings), 1e-3, np.float32)
        for _ in range(settings.steps):
            batch = rng.choice(len(encoded), settings.texts_per_step, p=sample_probs)
            grads, row_ids, row_grads = self.gradients(
                [encoded[i] for i in batch], targets[batch]
            )
            for param, grad, accumulator in zip(
                dense_params, grads, accumulators, strict=True
            ):
                accumulator += grad**2
                param -= settings.learning_rate * grad / np.sqrt(accumulator)
            row_accumulators[row_ids] += (row_grads**2).mean(axis=1)
            step_sizes = settings.embedding_learning_rate / np.sqrt(
                row_accumulators[row_ids]
            )
            self.embeddings[row_ids] -= step_sizes[:, None] * row_grads
            self.embeddings[-1] = 0
        return self

    def gradients(self, encoded: Sequence[np.ndarray], targets: np.ndarray) -> tuple:
        """Return mean log loss gradients as (dense gradients, embedding row ids, row gradients).

        Max pooling backpropagates to one window per text and filter, so only those are used.
        """
        argmax = [
            np.concatenate([m for _, m in self._maps(ids)], 1).argmax(1)
            for ids in encoded
        ]
        offsets = np.arange(self._reach)
        windows = np.stack(
            [encoded[i][pos[:, None] + offsets] for i, pos in enumerate(argmax)]
        )
        inputs = self.embeddings[windows].sum(axis=3)
        pooled = np.einsum("tfwd,wdf->tf", inputs, self.filters)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        errors = ((self._chances(pooled) - targets) / len(encoded)).astype(np.float32)
        pool_grads = errors[:, None] * self.weights * (hidden > 0)

        row_ids, inverse = np.unique(windows, return_inverse=True)
        row_grads = np.zeros((len(row_ids), self.settings.dimensions), np.float32)
        input_grads = np.einsum("tf,wdf->tfwd", pool_grads, self.filters)
        np.add.at(row_grads, inverse, input_grads[:, :, :, None, :])
        filter_grads = np.einsum("tfwd,tf->wdf", inputs, pool_grads) * self._mask
        return (
            (filter_grads, pool_grads.sum(0), errors @ hidden, errors.sum()),
            row_ids,
            row_grads,
        )

    def _initialise(
        self,
        encoded: Sequence[np.ndarray],
        targets: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Initialise the embeddings from document frequencies and labels.

        Max pooling learns from one window per text and would overfit to arbitrary rare words, so
        only frequent rows are initialised randomly. The first dimension starts at each row's
        increase in the log odds of class 1, estimated from the lower bound of a Wilson interval.
        """
        doc_freq, positives = np.zeros((2, len(self.embeddings)))
        for ids, target in zip(encoded, targets, strict=True):
            # Fancy indexing increments each distinct row once, so these are document counts.
            doc_freq[ids[: -self._reach]] += 1
            positives[ids[: -self._reach]] += target
        common_ids = np.flatnonzero(doc_freq >= _COMMON_SHARE * len(encoded))
        self.embeddings[common_ids] = rng.normal(
            0, 0.02, (len(common_ids), self.settings.dimensions)
        )

        z, prior = _STANDARD_ERRORS, targets.mean()
        margin = z * np.sqrt(
            positives * (doc_freq - positives) / np.maximum(doc_freq, 1) + z**2 / 4
        )
        lower_bound = np.maximum(
            (positives + z**2 / 2 - margin) / (doc_freq + z**2), prior
        )
        self.embeddings[:, 0] = np.log(lower_bound / (1 - lower_bound)) - np.log(
            prior / (1 - prior)
        )
        self.bias[:] = 0

    def _rows(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as its words' embedding row ids, followed by one window of padding."""
        bits, row_ids, text_indices = self.settings.hash_bits, [], []
        for words in iter_word_spans(texts):
            word_hashes = (words.whole(salt, bits) for salt in (1, 2))
            affixes = (
                words.prefixes(4, bits),
                words.prefixes(6, bits),
                words.suffixes(5, bits),
            )
            row_ids.append(
                np.stack(
                    [*word_hashes, *affixes], axis=1, dtype=np.int32, casting="unsafe"
                )
            )
            text_indices.append(words.texts.astype(np.int32))
        ends = np.cumsum(
            np.bincount(np.concatenate(text_indices), minlength=len(texts))
        )
        padding = np.full((self._reach, row_ids[0].shape[1]), 2**bits, np.int32)
        row_ids = np.concatenate(row_ids)
        return [np.concatenate([ids, padding]) for ids in np.split(row_ids, ends[:-1])]

    def _maps(self, row_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the feature maps in chunks, as (start position, filters x positions array)."""
        num_positions = len(row_ids) - self._reach + 1
        for start in range(0, num_positions, _WORDS_PER_STEP):
            count = min(_WORDS_PER_STEP, num_positions - start)
            chunk = row_ids[start : start + count + self._reach - 1]
            inputs = sum(self.embeddings.take(column, axis=0) for column in chunk.T)
            yield start, sum(
                f.T @ inputs[k : k + count].T for k, f in enumerate(self.filters)
            )

    def _pooled(self, encoded: Sequence[np.ndarray]) -> np.ndarray:
        """Max-pool each filter's responses per text, convolving all texts as one sequence."""
        offsets = lengths_to_offsets(np.array([len(ids) for ids in encoded]))
        cross_text = (offsets[1:, None] - np.arange(1, self._reach)).ravel()
        pooled = np.full((len(encoded), len(self.weights)), -np.inf, np.float32)
        for start, responses in self._maps(np.concatenate(encoded)):
            stop = start + responses.shape[1]
            responses[
                :, cross_text[(cross_text >= start) & (cross_text < stop)] - start
            ] = -np.inf
            first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
            text_starts = np.maximum(offsets[first : last + 1] - start, 0)
            chunk_max = np.maximum.reduceat(responses, text_starts, axis=1).T
            pooled[first : last + 1] = np.maximum(pooled[first : last + 1], chunk_max)
        return pooled

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return np.exp(-np.logaddexp(0, -(hidden @ self.weights + self.bias)))

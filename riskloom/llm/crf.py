"""A linear-chain conditional random field (CRF) in NumPy for word-level language tagging."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskloom.llm.batches import expand_ranges, lengths_to_offsets
from riskloom.llm.word_hashes import WordSpans, iter_word_spans


@dataclass(frozen=True)
class CrfSettings:
    """Hyperparameters for model size and for training on synthetic code-switched sequences."""

    hash_bits: int = 18
    lexicon_words: int = 2_000
    words_between_switches: int = 24
    sequence_words: int = 48
    sequences_per_step: int = 48
    steps: int = 200
    learning_rate: float = 0.1
    seed: int = 0


class LanguageCrf:
    """A language tagger using affixes, character 1- to 3-grams and lexicon membership."""

    def __init__(self, languages: Sequence[str], settings: CrfSettings = CrfSettings()):
        self.languages = tuple(languages)
        self.settings = settings
        self.weights = np.zeros((2**settings.hash_bits, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))
        # Sorted word hashes, each with a feature id that encodes the word's set of languages.
        self._lexicon = np.array([np.iinfo(np.int64).max])
        self._lexicon_features = np.zeros(1, np.int64)

    def label(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text index, start offset, end offset and language probabilities."""
        chunks = []
        for words in iter_word_spans(texts):
            ends = words.offsets + words.ends - words.starts
            scores = self._emissions(*self._features(words))
            chunks.append((words.texts, words.offsets, ends, scores))
        text_indices, starts, ends, emissions = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        probs, _ = forward_backward(
            emissions, self.transitions, np.bincount(text_indices)
        )
        return text_indices, starts, ends, probs

    def fit(self, texts: Sequence[str], languages: Sequence[str]) -> "LanguageCrf":
        """Maximise the word-label likelihood with Adagrad. Each language needs at least one word.

        Labels are per text, so training sequences are spliced together from runs of words. This
        provides word-level labels and the language switches needed to learn the transitions.
        """
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        lang_ids = np.array([self.languages.index(language) for language in languages])
        order = np.argsort(lang_ids, kind="stable")
        texts, lang_ids = [texts[i] for i in order], lang_ids[order]
        keys = [
            (lang_ids[words.texts], words.whole(0, 62))
            for words in iter_word_spans(texts)
        ]
        labels, hashes = map(np.concatenate, zip(*keys, strict=True))
        self._build_lexicon(hashes, labels)
        feature_chunks = [self._features(words) for words in iter_word_spans(texts)]
        features, counts = map(np.concatenate, zip(*feature_chunks, strict=True))
        starts = lengths_to_offsets(counts)
        words_per_lang = np.bincount(labels)

        sum_sq = np.ones_like(self.weights)
        trans_sum_sq = np.ones_like(self.transitions)
        for _ in range(settings.steps):
            batch = self._spliced(words_per_lang, rng)
            indices = batch.ravel()
            active = features[expand_ranges(starts[indices], counts[indices])]
            rows, grads, trans_grads = self._gradients(
                active, counts[indices], labels[batch]
            )
            sum_sq[rows] += grads**2
            self.weights[rows] -= settings.learning_rate * grads / np.sqrt(sum_sq[rows])
            # Use a higher learning rate: a word has dozens of features but only one transition.
            trans_sum_sq += trans_grads**2
            self.transitions -= (
                10 * settings.learning_rate * trans_grads / np.sqrt(trans_sum_sq)
            )
        return self

    def _features(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids, flattened in word order, and the feature count per word."""
        bits = self.settings.hash_bits
        lengths = words.ends - words.starts
        hashes = words.whole(0, 62)
        indices = np.searchsorted(self._lexicon, hashes)
        lexicon_features = self._lexicon_features[indices] * (
            self._lexicon[indices] == hashes
        )
        affixes = (
            affix(n, bits) for affix in (words.prefixes, words.suffixes) for n in (3, 4)
        )
        word_features = [lexicon_features, hashes % 2**bits, *affixes]
        char_indices = expand_ranges(words.starts, lengths)
        ngram_bounds = {
            n: (char_indices - n // 2, char_indices + (n + 1) // 2) for n in (1, 2, 3)
        }
        char_features = [
            words.hashed(*bounds, n, bits) for n, bounds in ngram_bounds.items()
        ]

        counts = len(word_features) + len(char_features) * lengths
        offsets = lengths_to_offsets(counts)
        features = np.empty(offsets[-1], np.int32)
        for slot, values in enumerate(word_features):
            features[offsets[:-1] + slot] = values
        base_offsets = (
            offsets[:-1] + len(word_features) - len(char_features) * words.starts
        )
        char_offsets = (
            np.repeat(base_offsets, lengths) + len(char_features) * char_indices
        )
        for slot, values in enumerate(char_features):
            features[char_offsets + slot] = values
        return features, counts

    def _emissions(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.weights.take(features, axis=0), lengths_to_offsets(counts)[:-1]
        )

    def _build_lexicon(self, hashes: np.ndarray, labels: np.ndarray) -> None:
        lexicons = []
        for lang_id in range(len(self.languages)):
            words, counts = np.unique(hashes[labels == lang_id], return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[
                : self.settings.lexicon_words
            ]
            lexicons.append(words[top_indices[counts[top_indices] > 1]])
        self._lexicon = np.unique(np.concatenate([*lexicons, self._lexicon[-1:]]))
        self._lexicon_features = np.zeros(len(self._lexicon), np.int64)
        rng = np.random.default_rng(self.settings.seed)
        lang_hashes = rng.integers(1, len(self.weights), len(lexicons))
        for words, lang_hash in zip(lexicons, lang_hashes, strict=True):
            self._lexicon_features[np.searchsorted(self._lexicon, words)] ^= lang_hash

    def _spliced(self, word_counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample word-index sequences that sometimes jump to a random position in any language."""
        shape = (self.settings.sequences_per_step, self.settings.sequence_words)
        is_run_start = rng.random(shape) < 1 / self.settings.words_between_switches
        is_run_start[:, 0] = True
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=is_run_start.size)
        langs = np.repeat(
            rng.integers(len(word_counts), size=len(run_lengths)), run_lengths
        )
        pos = expand_ranges(rng.integers(2**40, size=len(run_lengths)), run_lengths)
        return (
            lengths_to_offsets(word_counts)[langs] + pos % word_counts[langs]
        ).reshape(shape)

    def _gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the active feature ids, their gradients and the transition gradients.

        Each gradient is the expected count minus the observed count.
        """
        lengths = np.full(len(labels), labels.shape[1])
        emissions = self._emissions(features, counts)
        errors, trans_grads = forward_backward(emissions, self.transitions, lengths)
        errors[np.arange(labels.size), labels.ravel()] -= 1
        np.subtract.at(trans_grads, (labels[:, :-1], labels[:, 1:]), 1)
        feature_ids, inverse = np.unique(features, return_inverse=True)
        grads = [np.bincount(inverse, np.repeat(column, counts)) for column in errors.T]
        return feature_ids, np.stack(grads, axis=1), trans_grads


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginal label probabilities per position and expected transition counts.

    ``emissions`` holds the concatenated log scores of several sequences. They are reordered into a
    time-major layout, longest sequence first, so each time step is vectorised across sequences.
    """
    by_length = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0)))
    offsets = lengths_to_offsets(n_active)
    positions = expand_ranges(np.zeros_like(lengths), lengths)
    packed_indices = offsets[positions] + np.repeat(np.argsort(by_length), lengths)

    ones = np.ones((len(transitions), 1))
    scores = np.empty(emissions.shape)
    scores[packed_indices] = np.exp(
        np.clip(emissions - emissions @ ones / len(ones), -200, 200)
    )
    trans_potentials = np.exp(transitions)
    pair_sums = np.zeros(transitions.shape)
    steps = [
        (slice(prev, prev + count), slice(start, start + count))
        for prev, start, count in zip(
            offsets.tolist(), offsets[1:].tolist(), n_active[1:].tolist()
        )
    ]
    probs = scores / (scores @ ones)
    for prev, curr in steps:
        predicted = probs[prev] @ trans_potentials
        joint = predicted * scores[curr]
        probs[curr], scores[curr] = joint / (joint @ ones), predicted
    # ``scores`` now holds each position's forward prediction, before its emission is applied.
    for prev, curr in reversed(steps):
        posterior_ratio = probs[curr] / scores[curr]
        pair_sums += probs[prev].T @ posterior_ratio
        probs[prev] *= posterior_ratio @ trans_potentials.T
    return probs[packed_indices], pair_sums * trans_potentials

"""Dense feature extraction for the toxicity classifier, and term counting for its learned lexicon."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import HashIndex, RollingHash, matrix_to_list_array
from shelfcast.llm.texts import (
    LETTER,
    TextBlock,
    Words,
    split_batches,
    lower_code,
    word_kind,
)

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk moron shit stupid ugly
    abschaum arschloch dummkopf scheiße schlampe trottel vollidiot
    abruti connard crétin imbécile merde salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
"""
SECOND_PERSON_PRONOUNS = """
    you your yours yourself
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú usted ustedes vosotros eres
"""
# Characters substituted for letters to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "*": "*",
}

NUM_TIERS = 3
FEATURES = (
    *(
        f"tier_{tier}_{metric}"
        for tier in range(1, NUM_TIERS + 1)
        for metric in ("hits", "density", "variety", "peak")
    ),
    "insult_hits",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "lookalike_rate",
    "stretch_rate",
    "words",
)
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_PEAK_WINDOW_WORDS = 100
_TERM_COUNT_BUFFER_ROWS = 1 << 20


class _TokenizedBlock:
    """A block's words with leetspeak normalized, and their terms: hashes of each word and of its prefixes."""

    def __init__(self, texts: pa.Array):
        self.block = block = TextBlock(texts)
        self.letters = block.mapped(str.isalpha, bool)
        self.lookalikes = block.mapped(_LEETSPEAK_MAP.__contains__, bool) & np.roll(
            self.letters, -1
        )
        self.codes = block.mapped(
            lambda character: lower_code(_LEETSPEAK_MAP.get(character, character)),
            np.uint32,
        )
        char_classes = block.mapped(word_kind)
        char_classes[self.lookalikes] = LETTER
        self.words = words = Words(block, char_classes)
        hasher = RollingHash(self.codes)
        self.word_hashes = hasher.between(words.starts, words.ends)
        term_words = [np.arange(len(words.starts))]
        terms = [self.word_hashes]
        for length in _STEM_LENGTHS:
            word_indices = np.flatnonzero(words.ends - words.starts >= length)
            term_words.append(word_indices)
            terms.append(
                ~hasher.between(
                    words.starts[word_indices], words.starts[word_indices] + length
                )
            )
        self.term_words = np.concatenate(term_words)
        self.terms = np.concatenate(terms)


def tally_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per ``term``: overall (``documents``) and in ``toxic`` documents."""
    buffer = []

    def flush() -> pa.RecordBatch:
        terms, labels = map(np.concatenate, zip(*buffer))
        buffer.clear()
        unique_terms, inverse, doc_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(inverse, labels).astype(np.int64)
        return pa.record_batch(
            {
                "term": unique_terms.view(np.int64),
                "documents": doc_counts,
                "toxic": toxic_counts,
            }
        )

    for batch in split_batches(batches):
        tokenized = _TokenizedBlock(batch["text"])
        text_indices = tokenized.words.owners[tokenized.term_words]
        _, unique_indices = np.unique(
            tokenized.terms + text_indices.astype(np.uint64), return_index=True
        )
        buffer.append(
            (
                tokenized.terms[unique_indices],
                batch["label"].to_numpy()[text_indices[unique_indices]],
            )
        )
        if sum(len(terms) for terms, _ in buffer) > _TERM_COUNT_BUFFER_ROWS:
            yield flush()
    if buffer:
        yield flush()


class FeatureExtractor:
    """Computes ``FEATURES`` using a learned lexicon of sorted term hashes and their tiers."""

    def __init__(self, lexicon: tuple[np.ndarray, np.ndarray]):
        terms, self._tiers = lexicon
        self._lexicon = HashIndex(terms)
        self._insults, self._second_person = (
            HashIndex(np.unique(_TokenizedBlock(pa.array([words])).word_hashes))
            for words in (INSULTS, SECOND_PERSON_PRONOUNS)
        )

    def read(self, texts: pa.Array) -> pa.Array:
        """Return one feature list per text. A word counts toward its highest tier and all lower tiers.

        Filler text dilutes ``density``, so each tier also has ``variety``, its fraction of the text's
        distinct words, and ``peak``, the maximum hits in any window of ``_PEAK_WINDOW_WORDS`` words.
        """
        tokenized = _TokenizedBlock(texts)
        block = tokenized.block
        words = tokenized.words
        codes = tokenized.codes
        per_word = 1 / np.maximum(words.counts, 1)
        per_character = 1 / np.maximum(block.lengths, 1)

        def count_per_text(word_indices: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners[word_indices], minlength=block.size)

        insult_indices, _ = self._insults.matches(tokenized.word_hashes)
        pronoun_indices, _ = self._second_person.matches(tokenized.word_hashes)
        term_indices, lexicon_indices = self._lexicon.matches(tokenized.terms)
        tiers = np.zeros(len(words.starts), np.int8)
        np.maximum.at(
            tiers, tokenized.term_words[term_indices], self._tiers[lexicon_indices]
        )
        tiers[insult_indices] = np.maximum(tiers[insult_indices], 1)
        _, unique_indices = np.unique(
            tokenized.word_hashes + words.owners.astype(np.uint64), return_index=True
        )

        def compute_tier_features(tier: int) -> tuple[np.ndarray, ...]:
            hit_indices = np.flatnonzero(tiers >= tier)
            variety = count_per_text(
                unique_indices[tiers[unique_indices] >= tier]
            ) / np.maximum(count_per_text(unique_indices), 1)
            return (
                count_per_text(hit_indices),
                count_per_text(hit_indices) * per_word,
                variety,
                _peak_window_count(hit_indices, words),
            )

        is_elongated = (
            tokenized.letters
            & (codes == np.roll(codes, 1))
            & (codes == np.roll(codes, 2))
        )
        columns = [
            *(
                feature
                for tier in range(1, NUM_TIERS + 1)
                for feature in compute_tier_features(tier)
            ),
            count_per_text(insult_indices),
            count_per_text(insult_indices) * per_word,
            count_per_text(pronoun_indices) * per_word,
            _pronoun_proximity(
                np.flatnonzero(tiers), pronoun_indices, words.owners, block.size
            ),
            block.count(block.mapped(str.isupper, bool)) * per_character,
            block.count(block.mapped(_is_punctuation, bool)) * per_character,
            block.count(block.mapped("!?¡¿".__contains__, bool)) * per_word,
            block.count(tokenized.lookalikes) * per_word,
            block.count(is_elongated) * per_word,
            words.counts,
        ]
        return matrix_to_list_array(np.column_stack(columns))


def _is_punctuation(character: str) -> bool:
    return not (character.isspace() or word_kind(character))


def _peak_window_count(hit_indices: np.ndarray, words: Words) -> np.ndarray:
    """Return each text's maximum number of hits in a sliding window of ``_PEAK_WINDOW_WORDS`` words."""
    text_indices = words.owners[hit_indices]
    peaks = np.zeros(len(words.counts), np.int64)
    window_ends = np.minimum(
        hit_indices + _PEAK_WINDOW_WORDS, words.bounds[text_indices + 1]
    )
    np.maximum.at(
        peaks,
        text_indices,
        np.searchsorted(hit_indices, window_ends) - np.arange(len(hit_indices)),
    )
    return peaks


def _pronoun_proximity(
    hit_indices: np.ndarray,
    pronoun_indices: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Return each text's inverse minimum distance, in words, from a toxic word to a second-person pronoun.

    Texts without such a pair get 0.
    """
    proximity = np.zeros(num_texts)
    if len(pronoun_indices):
        insertion_points = np.searchsorted(pronoun_indices, hit_indices)
        for nearest in (
            pronoun_indices.take(insertion_points - 1, mode="clip"),
            pronoun_indices.take(insertion_points, mode="clip"),
        ):
            same_text = text_indices[nearest] == text_indices[hit_indices]
            np.maximum.at(
                proximity,
                text_indices[hit_indices],
                same_text / np.maximum(np.abs(nearest - hit_indices), 1),
            )
    return proximity

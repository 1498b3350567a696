"""Fuzzy matching of short license notices.

Texts and notices are normalized to words joined by single spaces. Each notice is split into
``max_edits + 1`` seeds, and an Aho-Corasick automaton finds all seeds in one pass. Only the window around
a seed hit is passed to the ``regex`` library's fuzzy matcher. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import offsets
from shelfcast.llm.pigeonhole import partition_pattern, windows
from shelfcast.llm.texts import (
    GAP,
    LETTER,
    TextBlock,
    Words,
    make_block_udf,
    sanitize_text,
)


class LicenseNotice(NamedTuple):
    """A phrase that indicates a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names and opening words of common licenses. Short names one edit apart from each other must match exactly.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "www apache org licenses", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("gpl", "gnu gpl", 0),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    LicenseNotice("cc0", "cc0 1 0", 0),
    LicenseNotice("cc-by", "cc by 4 0", 0),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 2),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_SCAN_SCHEMA = """struct<n_words: long, notices: array<struct<
    label: string, phrase: string, word: long, start: long, end: long, edits: int, score: double>>>"""
_SPACE = ord(" ")


def with_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all whole-word notice matches ordered by position.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each match has the
    notice's ``label`` and ``phrase``, the 0-based index of its first ``word``, its ``start`` and ``end``
    code point offsets, its number of ``edits`` and a ``score``, the unedited fraction of the phrase. When
    matches of the same notice overlap, the one with fewer edits is kept, with ties going to the earlier one.

    Rows are scanned independently and in full, so duplicate rows and null ids need no special handling.
    Null and empty texts have no words and no notices. Existing ``n_words`` and ``notices`` columns are
    overwritten; others are preserved.
    """
    scan_result = make_block_udf(NoticeScanner(notices).scan, _SCAN_SCHEMA)(
        sanitize_text()
    )
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "notices": scan_result["notices"]}
    )


class NoticeScanner:
    """Matches notices using one automaton for all seeds and one regex per notice and edit distance."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("Give at least one notice to look for.")
        _, phrases = _normalize_words(
            TextBlock(pa.array([notice.phrase for notice in notices]))
        )
        self.notices = [
            notice._replace(phrase=normalized.strip(" "))
            for notice, normalized in zip(notices, phrases)
        ]
        self.patterns = [
            [
                rf"(?<= )(?:{regex.escape(phrase)}){{e<={edits}}}(?= )"
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self.notices
        ]
        seeds = defaultdict(list)
        for notice_idx, (_, phrase, max_edits) in enumerate(self.notices):
            for start, end in partition_pattern(len(phrase), max_edits):
                seeds[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count and notice matches for each text."""
        block = TextBlock(texts)
        words, normalized_texts = _normalize_words(block)
        results = []
        for row, normalized in enumerate(normalized_texts):
            row_slice = slice(*words.bounds[row : row + 2])
            matches = sorted(self._matches(normalized))
            if matches:
                matches = _to_source_offsets(
                    matches,
                    words.starts[row_slice] - block.bounds[row],
                    words.ends[row_slice] - block.bounds[row],
                )
            results.append((words.counts[row], matches))
        return results

    def _matches(
        self, normalized: str
    ) -> Iterator[tuple[int, int, int, LicenseNotice]]:
        candidate_starts = defaultdict(set)
        for last_char_idx, occurrences in self.seeds.iter(normalized):
            for notice_idx, seed_end in occurrences:
                candidate_starts[notice_idx].add(last_char_idx + 1 - seed_end)
        for notice_idx, starts in candidate_starts.items():
            notice = self.notices[notice_idx]
            for lo, hi in windows(
                starts, len(notice.phrase), notice.max_edits + 1, 0, len(normalized)
            ):
                yield from (
                    (*match, notice)
                    for match in _iter_matches_by_distance(
                        self.patterns[notice_idx], normalized, lo, hi
                    )
                )


def _iter_matches_by_distance(
    patterns: Sequence[str], normalized: str, lo: int, hi: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, edits)`` by increasing edit distance, searching only unmatched spans in each pass."""
    unmatched_spans = [(lo, hi)]
    for edits, pattern in enumerate(patterns):
        search_spans = unmatched_spans
        unmatched_spans = []
        for start, end in search_spans:
            gap_start = start
            for match in regex.finditer(pattern, normalized[start:end]):
                yield start + match.start(), start + match.end(), edits
                unmatched_spans.append((gap_start, start + match.start()))
                gap_start = start + match.end()
            unmatched_spans.append((gap_start, end))


def _to_source_offsets(
    matches: list[tuple], word_starts: np.ndarray, word_ends: np.ndarray
) -> list[tuple]:
    """Map matches in the normalized text back to the source text, given the source offsets of its words."""
    normalized_starts = offsets(word_ends - word_starts + 1) + 1
    source_matches = []
    for start, end, edits, (label, phrase, _) in matches:
        first_word, last_word = (
            np.searchsorted(normalized_starts, [start, end], "right") - 1
        )
        source_matches.append(
            (
                label,
                phrase,
                first_word,
                word_starts[first_word],
                word_ends[last_word],
                edits,
                1 - edits / len(phrase),
            )
        )
    return source_matches


def _normalize_words(block: TextBlock) -> tuple[Words, list[str]]:
    """Return the words, and each text as lowercased words separated and surrounded by single spaces."""
    codes = block.mapped(_normalize_code_point, np.uint32)
    in_word = codes != _SPACE
    words = Words(block, np.where(in_word, np.uint8(LETTER), np.uint8(GAP)))
    in_word[words.ends] = True
    joined = " " + codes[in_word].tobytes().decode("utf-32-le")
    bounds = offsets(words.ends - words.starts + 1)[words.bounds].tolist()
    return words, [joined[start : end + 1] for start, end in zip(bounds, bounds[1:])]


def _normalize_code_point(character: str) -> int:
    if not character.isascii():
        return ord(character)
    return ord(character.lower()) if character.isalnum() else _SPACE

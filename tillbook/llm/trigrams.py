"""Boolean trigram queries for regular expressions, and an inverted index to evaluate them.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes with A-Z
lower-cased. A query is a prefilter: it selects every text that the regex matches, but may return false positives.
"""

from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import distinct, lookup_sorted
from tillbook.llm.words import get_utf8_buffer

# A subexpression is expanded into exact strings only while it matches at most this many.
_MAX_EXACT_STRINGS = 12


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset

    @property
    def trigrams(self) -> set[bytes]:
        return set().union(
            *[
                part.trigrams if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            ]
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(True, parts)


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(False, parts)


def _as_query(analysis: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(analysis, TrigramQuery):
        return analysis
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in analysis
    )


def _analyze_character_class(members: list) -> set[bytes] | TrigramQuery:
    code_points = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    return {chr(code_point).encode().lower() for code_point in code_points}


def _analyze_element(opcode, value) -> set[bytes] | TrigramQuery:
    """Return the exact strings that a regex element matches, or fall back to a query that every match satisfies."""
    if opcode is syntax.LITERAL:
        return _analyze_character_class([(opcode, value)])
    if opcode is syntax.IN:
        return _analyze_character_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1) and isinstance(
            body_analysis := _analyze_sequence(body), set
        ):
            return body_analysis | {b""}
        return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[bytes] | TrigramQuery:
    """Apply :func:`_analyze_element` to a sequence, concatenating adjacent exact strings where possible."""
    conjuncts, exact_strings = [], {b""}
    for element in elements:
        analysis = _analyze_element(*element)
        if isinstance(analysis, TrigramQuery):
            conjuncts += [exact_strings, analysis]
            exact_strings = {b""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a pattern matched in ASCII mode. Returns ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


class TrigramIndex:
    """An inverted index from each given trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        trigrams = sorted(trigrams)
        codes = np.array([int.from_bytes(trigram) for trigram in trigrams], np.uint32)
        data, offsets = get_utf8_buffer(pc.ascii_lower(texts))
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        is_trigram_prefix = np.zeros(1 << 16, bool)
        is_trigram_prefix[codes >> 8] = True
        positions = np.flatnonzero(is_trigram_prefix[bigrams])
        found, trigram_ids = lookup_sorted(
            codes, bigrams[positions].astype(np.uint32) << 8 | data[positions + 2]
        )
        text_ids = np.searchsorted(offsets, positions[found], side="right") - 1

        trigram_ids, text_ids = np.divmod(
            distinct(trigram_ids * len(texts) + text_ids), len(texts)
        )
        self._postings = dict(
            zip(
                trigrams,
                np.split(
                    text_ids, np.searchsorted(trigram_ids, np.arange(1, len(codes)))
                ),
            )
        )
        self._everything = np.arange(len(texts))

    def search(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, by intersection and union of posting lists."""
        if isinstance(query, bytes):
            return self._postings[query]
        postings = [self.search(part) for part in query.parts]
        return (
            reduce(np.intersect1d if query.needs_all else np.union1d, postings)
            if postings
            else self._everything
        )

"""Derive the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The query may produce false positives, but
never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

_MAX_STRINGS = 32
_MAX_CLASS_SIZE = 8
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of ``parts``, each a trigram or a nested query."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of ``parts``."""

    parts: frozenset


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a pattern's trigram query, for text with A-Z lowercased and non-ASCII characters replaced by ``?``.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses Java-only syntax.
    """
    try:
        with warnings.catch_warnings(action="error"):
            parsed = _parser.parse(pattern, re.ASCII)
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL
    return _combine_requirements(*_analyze_sequence(parsed))


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return all strings the sequence can match (None if too many) and a query for its remaining constraints."""
    current_strings, constraints, is_exact = {""}, [], True
    for item in items:
        strings, query = _analyze_item(*item)
        constraints.append(query)
        if strings is not None and len(current_strings) * len(strings) <= _MAX_STRINGS:
            current_strings = {
                prefix + suffix for prefix in current_strings for suffix in strings
            }
        else:
            constraints.append(_strings_to_query(current_strings))
            current_strings, is_exact = strings or {""}, False
    return (
        (current_strings, _all_of(constraints))
        if is_exact
        else (None, _all_of([*constraints, _strings_to_query(current_strings)]))
    )


def _analyze_item(opcode: object, argument) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL:
        return {_normalize_char(argument)}, MATCH_ALL
    if opcode is syntax.IN:
        return _expand_char_class(argument), MATCH_ALL
    if opcode in _ZERO_WIDTH:
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*(strings for strings, _ in branches)), MATCH_ALL
        return None, _any_of(_combine_requirements(*branch) for branch in branches)
    if opcode in _REPEATS:
        min_repeats, max_repeats, subpattern = argument
        strings, query = _analyze_sequence(subpattern)
        if min_repeats > 0:
            return None, _combine_requirements(strings, query)
        if max_repeats == 1 and strings is not None:
            return strings | {""}, MATCH_ALL
    return None, MATCH_ALL


def _expand_char_class(items: list[tuple]) -> set[str] | None:
    code_points = set()
    for opcode, argument in items:
        if opcode is syntax.LITERAL:
            code_points.add(argument)
        elif opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_CLASS_SIZE:
            code_points.update(range(argument[0], argument[1] + 1))
        else:
            return None
    return (
        set(map(_normalize_char, code_points))
        if len(code_points) <= _MAX_CLASS_SIZE
        else None
    )


def _normalize_char(code_point: int) -> str:
    return chr(code_point).lower() if code_point < 0x80 else "?"


def _combine_requirements(strings: set[str] | None, query: Query) -> Query:
    return query if strings is None else _all_of([query, _strings_to_query(strings)])


def _strings_to_query(strings: set[str]) -> Query:
    """Build a query matching any of ``strings``. A string that contains another is redundant and is dropped."""
    minimal = [
        string
        for string in strings
        if not any(other in string for other in strings - {string})
    ]
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in minimal
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AllOf) else [query] for query in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AnyOf) else [query] for query in queries)
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)

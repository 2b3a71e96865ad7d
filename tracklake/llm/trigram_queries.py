"""Derive the trigrams a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a necessary
but not sufficient condition. It applies to lower-cased text, so it works for both case-sensitive
and case-insensitive patterns. Unsupported constructs are assumed to match anything.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

if sys.version_info >= (3, 11):
    from re import _parser as regex_parser
else:
    import sre_parse as regex_parser

# Larger character classes and alternations would produce many trigrams but prune few candidates.
MAX_CLASS_SIZE = 8
MAX_ALTERNATIVES = 64

# Java and Python parse nested or intersected classes, `\v` and octal escapes differently.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\\[v0]")


@dataclass(frozen=True)
class AllOf:
    """A logical AND of `parts`, each of which is a trigram or a subquery."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A logical OR of `parts`."""

    parts: frozenset


Query = str | AllOf | AnyOf

# The query for a pattern with no required trigrams: every text is a candidate.
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for `pattern`."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(regex_parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    required = frozenset().union(
        *(p.parts if isinstance(p, AllOf) else {p} for p in parts)
    )
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant clauses that are strict supersets of another."""
    clauses = {
        part.parts if isinstance(part, AllOf) else frozenset({part}) for part in parts
    }
    minimal = frozenset(
        _all_of(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )
    return next(iter(minimal)) if len(minimal) == 1 else AnyOf(minimal)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's exact match set to a query. An existing query is returned as is."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    required, exact_matches = [], {""}
    for match_info in (info for node in nodes for info in _analyse_node(*node)):
        if (
            isinstance(match_info, set)
            and len(exact_matches) * len(match_info) <= MAX_ALTERNATIVES
        ):
            exact_matches = {
                prefix + suffix for prefix in exact_matches for suffix in match_info
            }
        elif isinstance(match_info, set):
            required.append(exact_matches)
            exact_matches = match_info
        else:
            required += [exact_matches, match_info]
            exact_matches = {""}
    return (
        _all_of(map(_as_query, [*required, exact_matches]))
        if required
        else exact_matches
    )


def _analyse_node(opcode, argument) -> Iterator[set[str] | Query]:
    """Yield an exact match set or a query for each consecutive part of a parsed regex node."""
    match opcode.name:
        case "LITERAL":
            yield _expand_character_class([(opcode, argument)])
        case "IN":
            yield _expand_character_class(argument)
        case "SUBPATTERN" if not argument[1] & re.UNICODE:
            yield _analyse_sequence(argument[3])
        case "BRANCH":
            branches = [_analyse_sequence(branch) for branch in argument[1]]
            all_exact = all(isinstance(branch, set) for branch in branches)
            yield (
                set().union(*branches)
                if all_exact
                else _any_of(map(_as_query, branches))
            )
        case "MAX_REPEAT" | "MIN_REPEAT":
            min_repeats, max_repeats, body = argument
            match_info = _analyse_sequence(body)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(match_info, set):
                yield match_info | {""}
            else:
                yield from [match_info] * min(min_repeats, 3)
                if max_repeats > min(min_repeats, 3):
                    yield MATCH_ALL
        case "AT" | "ASSERT" | "ASSERT_NOT":
            yield {""}
        case _:
            yield MATCH_ALL


def _expand_character_class(members: Iterable[tuple]) -> set[str] | Query:
    """Expand a small ASCII class to its lower-cased characters, or return `MATCH_ALL`.

    Non-ASCII letters are not expanded because lower-casing can change their length.
    """
    chars = set()
    for opcode, argument in members:
        if opcode.name not in ("LITERAL", "RANGE"):
            return MATCH_ALL
        first, last = argument if opcode.name == "RANGE" else (argument, argument)
        if not chr(last).isascii():
            return MATCH_ALL
        chars |= {chr(code).lower() for code in range(first, last + 1)}
    return chars if len(chars) <= MAX_CLASS_SIZE else MATCH_ALL

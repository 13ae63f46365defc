"""A trigram inverted index, and translation of regular expressions into Boolean queries against it.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII. A query
may produce false positives, but never false negatives.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

_MAX_EXPANSIONS = 16
# Nested and intersected classes, \v, octal escapes and the flags u and x, which Python and Java parse differently.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """An AND of ``terms`` if ``needs_all`` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query."""
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate that is true if a text with this trigram array is a candidate match."""
        predicates = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies; ``MATCH_ALL`` if no required trigram is found."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL  # Java-only syntax, such as \p{Alpha}.


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return a (``trigram``, ``doc_id``) row per distinct trigram in each full text. Null texts produce no rows.

    Pass ``trigrams`` to build posting lists for only those trigrams.
    """
    pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    )
    matches = array_distinct(regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1))
    return docs.select(
        explode(array_distinct(transform(matches, lower))).alias("trigram"), "doc_id"
    )


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie regex from sorted, equal-length words. It rejects a position with one check per character."""
    if not any(words):
        return "" if words else "(?!)"
    suffixes = {
        f"\\x{ord(head):02x}": [word[1:] for word in group]
        for head, group in groupby(words, lambda w: w[0])
    }
    return f"(?=[{''.join(suffixes)}])(?:{'|'.join(head + _build_trie_pattern(rest) for head, rest in suffixes.items())})"


def _build_sequence_query(sequence: Iterable) -> Query:
    """Expand runs of nodes into small sets of literals, and require the trigrams of at least one literal per run."""
    terms, literals = [], {""}
    for node in sequence:
        expansions = _expand_sequence([node])
        if expansions is None:
            terms += [_build_literals_query(literals), _build_node_query(*node)]
            literals = {""}
        elif len(literals) * len(expansions) > _MAX_EXPANSIONS:
            terms.append(_build_literals_query(literals))
            literals = expansions
        else:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
    return _all_of([*terms, _build_literals_query(literals)])


def _build_node_query(opcode, argument) -> Query:
    match opcode:
        case syntax.SUBPATTERN:
            return _build_sequence_query(argument[-1])
        case syntax.BRANCH:
            return _any_of([_build_sequence_query(branch) for branch in argument[-1]])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, _, body = argument
            return _build_sequence_query(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    """Return all strings the nodes can match, lowercased, or None if there are too many or any is non-ASCII."""
    expansions = {""}
    for node in sequence:
        alternatives = _expand_node(*node)
        if None in alternatives:
            return None
        expansions = {
            prefix + suffix
            for prefix in expansions
            for suffixes in alternatives
            for suffix in suffixes
        }
        if len(expansions) > _MAX_EXPANSIONS:
            return None
    return expansions


def _expand_node(opcode, argument) -> list[set[str] | None]:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return [{chr(argument).lower()}]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [{""}]
        case syntax.IN:
            return [_expand_sequence([member]) for member in argument]
        case syntax.SUBPATTERN:
            return [_expand_sequence(argument[-1])]
        case syntax.BRANCH:
            return [_expand_sequence(branch) for branch in argument[-1]]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if argument[1] <= 3:
            min_repeats, max_repeats, body = argument
            return [
                _expand_sequence(list(body) * repeats)
                for repeats in range(min_repeats, max_repeats + 1)
            ]
    return [None]


def _build_literals_query(literals: set[str]) -> Query:
    return _any_of(
        [
            _all_of([literal[i : i + 3] for i in range(len(literal) - 2)])
            for literal in sorted(literals)
        ]
    )


def _all_of(terms: list[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: list[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in terms else Query(False, tuple(dict.fromkeys(terms)))
    )

"""Boolean trigram queries: which three-letter pieces any match of a regular expression must hold."""

from __future__ import annotations

from itertools import product
from re import _constants as rc
from re import _parser

MAX_STRINGS = 64


def _strings_of(items) -> set[str] | None:
    """Every string that a sequence of pattern items can match, or None if there are many."""
    found = {""}
    for item in items:
        options = _options(item)
        if options is None or len(found) * len(options) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def _options(item) -> set[str] | None:
    kind, value = item
    if kind is rc.LITERAL:
        return {chr(value).lower()}
    if kind is rc.IN and all(k is rc.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is rc.SUBPATTERN:
        return _strings_of(value[-1])
    if kind is rc.BRANCH:
        branches = [_strings_of(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is rc.MAX_REPEAT and value[1] != rc.MAXREPEAT and value[1] <= 5:
        low, high, body = value
        one = _strings_of(body)
        if one is None or len(one) ** high > MAX_STRINGS:
            return None
        return {"".join(p) for n in range(low, high + 1) for p in product(one, repeat=n)}
    return None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Clauses of lower-case trigrams; a text can match only if it holds all trigrams of some clause.

    An empty list means that the expression has no mandatory trigram.
    """
    clauses = [frozenset()]

    def require(strings: set[str]) -> None:
        nonlocal clauses
        choices = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in choices and len(clauses) * len(choices) <= MAX_STRINGS:
            clauses = [a | b for a, b in product(clauses, choices)]

    run = {""}
    for item in _parser.parse(pattern):
        options = _options(item)
        if options is not None and len(run) * len(options) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, options)}
        else:
            require(run)
            run = options or {""}
    require(run)
    smallest = [c for c in set(clauses) if not any(o < c for o in clauses)]
    return [] if frozenset() in smallest else sorted(smallest, key=sorted)

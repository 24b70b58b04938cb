"""Fuzzy matching of lexicon terms in text, with each hit weighted by its context."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# Symbols inside a word are treated as obfuscated letters.
_WORD_PATTERN = re.compile(r"\w+(?:[@$*!]\w+)*")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,300}"|[“„][^“”\n]{1,300}[”“]|«[^»\n]{1,300}»|(?m:^>.*)'
)

# Cue words for reported speech and direct address in English, French, German and Spanish.
REPORTING_CUES = frozenset(
    "said says wrote called quoted shouted word term insult"
    " dit écrit traité mot terme insulte"
    " sagte schrieb nannte wort begriff beleidigung"
    " dijo escribió llamó palabra término insulto".split()
)
ADDRESSING_CUES = frozenset(
    "you your yourself tu toi vous dich dir bist tú eres usted".split()
)

CONTEXT_WORDS = 4
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5

_MAX_STATES = 100_000

Match = tuple[int, int]


class LexiconHit(NamedTuple):
    """A ``word`` at edit distance ``edits`` from a lexicon ``term``, with its ``context`` weight."""

    position: int
    word: str
    term: int
    edits: int
    context: float


def tokenize_lowercase(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 0 for up to three characters, 1 for up to seven, else 2."""
    return min(len(term) // 4, 2)


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``slack`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    term: int | None = None
    slack: int = 0


@dataclass(eq=False, slots=True)
class _State:
    """A DFA state. ``edits`` holds the edit distance from the input so far to each of ``nodes``."""

    nodes: tuple[_Node, ...]
    edits: bytes
    match: Match | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A fuzzy matcher that intersects a Levenshtein automaton with a trie of the terms.

    The DFA is built lazily: each transition is computed on first use and cached. After that,
    matching a word costs one lookup per character, regardless of the number of terms.
    """

    def __init__(
        self,
        terms: Sequence[str],
        allowlist: frozenset[str] = frozenset(),
        exact: bool = False,
    ):
        """Build the trie. Words in ``allowlist`` never match; ``exact`` disables fuzzy matching."""
        self._allowed = [0 if exact else max_edit_distance(term) for term in terms]
        self._innocent, self._root = allowlist, _Node()
        for index, term in enumerate(terms):
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = index
            for node in path:
                node.slack = max(node.slack, self._allowed[index])
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return (edit distance, term index) for the closest term within its edit limit, if any."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.nodes:
                return None
        return None if word in self._innocent else state.match

    def scan(self, texts: Sequence[str]) -> list[tuple[int, list[LexiconHit]]]:
        """Return the word count and lexicon hits for each text."""
        tokenized = [tokenize_lowercase(text) for text in texts]
        matches = {
            word: match
            for word in set().union(*tokenized)
            if (match := self.match(word))
        }
        return [
            (
                len(words),
                (
                    []
                    if matches.keys().isdisjoint(words)
                    else _build_hits(text, words, matches)
                ),
            )
            for text, words in zip(texts, tokenized, strict=True)
        ]

    def _forget(self) -> None:
        self._states: dict[tuple[tuple[_Node, ...], bytes], _State] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in zip(state.nodes, state.edits, strict=True):
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.slack:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for ``frontier`` and all nodes reachable from it by deletions."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.slack + 1):
                min_edits[node] = edits
                if edits < node.slack:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        nodes = tuple(sorted(min_edits, key=id))
        key = nodes, bytes(map(min_edits.get, nodes))
        if key not in self._states:
            candidates = [
                (min_edits[node], node.term) for node in nodes if node.term is not None
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self._allowed[term]
            ]
            self._states[key] = _State(*key, min(matches, default=None))
        return self._states[key]


def _build_hits(
    text: str, words: list[str], matches: dict[str, Match]
) -> list[LexiconHit]:
    quoted_positions = _find_quoted_positions(text.lower())
    hits = []
    for position, word in enumerate(words):
        if word in matches:
            preceding_words = words[max(position - CONTEXT_WORDS, 0) : position]
            context_words = (
                preceding_words + words[position + 1 : position + 1 + CONTEXT_WORDS]
            )
            context_weight = QUOTED if position in quoted_positions else 1.0
            if not REPORTING_CUES.isdisjoint(preceding_words):
                context_weight *= REPORTED
            elif position not in quoted_positions and not ADDRESSING_CUES.isdisjoint(
                context_words
            ):
                context_weight *= ADDRESSED
            edits, term = matches[word]
            hits.append(LexiconHit(position, word, term, edits, context_weight))
    return hits


def _find_quoted_positions(text: str) -> set[int]:
    quoted_positions, position, offset = set(), 0, 0
    for quotation in _QUOTATION_PATTERN.finditer(text):
        start = position + len(_WORD_PATTERN.findall(text, offset, quotation.start()))
        position = start + len(_WORD_PATTERN.findall(quotation[0]))
        offset = quotation.end()
        quoted_positions.update(range(start, position))
    return quoted_positions

"""A word-level suffix automaton over multiple passages (Blumer et al. 1985). Runs on executors."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Automaton(NamedTuple):
    """Parallel lists of each state's transitions, suffix link, longest string length and earliest document id."""

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    owners: list[int]


def build_automaton(passages: Iterable[tuple[int, Sequence[Hashable]]]) -> Automaton:
    """Build an automaton of all substrings from (document id, words) pairs, which must be sorted by id."""
    edges, links, lengths, first_doc_ids = automaton = Automaton([{}], [-1], [0], [0])

    def add_state(
        transitions: dict[Hashable, int], link: int, length: int, first_doc_id: int
    ) -> int:
        edges.append(transitions)
        links.append(link)
        lengths.append(length)
        first_doc_ids.append(first_doc_id)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: Hashable) -> int:
        """Return the state whose longest string is that of `state` plus `word`, cloning the target if needed."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            edges[target].copy(),
            links[target],
            lengths[state] + 1,
            first_doc_ids[target],
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for doc_id, words in passages:
        last = 0
        for word in words:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return automaton


def matching_statistics(
    automaton: Automaton, words: Iterable[Hashable], before_doc_id: int
) -> Iterator[int]:
    """Yield the length of the longest match ending at each word, among documents with ids below `before_doc_id`."""
    edges, links, lengths, first_doc_ids = automaton
    state = match_length = 0
    for word in words:
        while True:
            target = edges[state].get(word)
            if target and first_doc_ids[target] < before_doc_id:
                state, match_length = target, match_length + 1
                break
            if not state:
                break
            state = links[state]
            match_length = lengths[state]
        yield match_length

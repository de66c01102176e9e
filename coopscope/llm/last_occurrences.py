"""Track the last occurrence of each suffix of a growing word sequence. Runs on executors.

The suffixes of the sequence are the states on one path of its suffix automaton's suffix link tree. A link-cut tree
(Sleator and Tarjan 1983) decomposes that tree into preferred paths whose states share the same last end position,
stored as the path's colour. Appending a word runs the access operation on the new state, which reads the old colour
of each path up to the root and recolours the visited states with the new position.
"""

from collections.abc import Hashable


class LastOccurrences:
    """A suffix automaton whose states are also the nodes of a link-cut tree.

    State 0 is the empty suffix. It belongs to no path, so it also serves as the tree's null node.
    """

    def __init__(self, capacity: int) -> None:
        """Preallocate storage for a sequence of up to `capacity` words."""
        self._moves: list[dict[Hashable, int]] = [{}]
        (
            self._length,
            self._link,
            self._left,
            self._right,
            self._parent,
            self._colour,
        ) = ([0] * (2 * capacity + 1) for _ in range(6))
        self._link[0] = -1
        self._whole = 0

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return (length, distance) for each path containing its suffixes, longest first.

        The suffix of that length last ended `distance` words earlier, and no longer suffix ended there.
        """
        length = self._length
        right = self._right
        parent = self._parent
        colour = self._colour
        end = length[self._whole]
        child = self._extend(word)
        state = parent[child] = self._link[child]
        matches = []
        while state:
            self._splay(state)
            matches.append((length[state], end - colour[state]))
            # The longer suffixes on this path do not end here, so split them into a path that keeps the old colour.
            colour[right[state]], right[state] = colour[state], child
            child, state = state, parent[state]
        colour[child] = end
        return matches

    def _extend(self, word: Hashable) -> int:
        """Extend the automaton by one word and return the state for the whole sequence."""
        transitions = self._moves
        length = self._length
        link = self._link
        state, new_state = self._whole, len(transitions)
        transitions.append({})
        length[new_state], self._whole = length[state] + 1, new_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state < 0:
            return new_state
        link[new_state] = target = transitions[state][word]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            length[clone], link[clone] = length[state] + 1, link[target]
            link[new_state] = link[target] = clone
            self._insert_above(target, clone)
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        return new_state

    def _insert_above(self, state: int, clone: int) -> None:
        """Insert `clone` immediately before `state` on its path."""
        left, parent = self._left, self._parent
        self._splay(state)
        left[clone], self._right[clone], self._colour[clone] = (
            left[state],
            state,
            self._colour[state],
        )
        parent[clone] = parent[state]
        parent[left[clone]] = parent[state] = clone
        left[state] = 0

    def _splay(self, state: int) -> None:
        """Move `state` to the root of its path's splay tree, where the path's colour is stored."""
        left = self._left
        right = self._right
        parent = self._parent
        root = state
        while state in (left[parent_state := parent[state]], right[parent_state]):
            root = parent_state
            grandparent = parent[parent_state]
            if parent_state in (left[grandparent], right[grandparent]):
                root = grandparent
                self._rotate(
                    parent_state
                    if (left[parent_state] == state)
                    == (left[grandparent] == parent_state)
                    else state
                )
            self._rotate(state)
        self._colour[state] = self._colour[root]

    def _rotate(self, state: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        parent_state = parent[state]
        grandparent = parent[parent_state]
        if left[grandparent] == parent_state:
            left[grandparent] = state
        elif right[grandparent] == parent_state:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent_state] == state else (right, left)
        )
        inner_child = opposite_side[state]
        same_side[parent_state], opposite_side[state] = inner_child, parent_state
        parent[inner_child], parent[parent_state], parent[state] = (
            parent_state,
            state,
            grandparent,
        )

"""Deep-shallow sorting of suffixes: by words to a shallow depth, then by blind tries."""

from __future__ import annotations

import numpy as np

#: Bytes that the sort by words compares; only suffixes that agree in all of them go to a trie.
SHALLOW = 32


class BlindTrie:
    """Strings of one length by their branching bytes alone.

    A node is [depth, {byte: child}], a leaf [length, string, members]. An insertion follows the branching bytes
    to some leaf without looking at the bytes between, compares the string with that leaf once, and branches
    where the two differ.
    """

    def __init__(self, length: int) -> None:
        self.length, self.root = length, None

    def insert(self, string: bytes, member: int) -> None:
        leaf = [self.length, string, [member]]
        if self.root is None:
            self.root = leaf
            return
        node = self.root
        while node[0] < self.length:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[1] == string:
            node[2].append(member)
            return
        depth = next(k for k in range(self.length) if string[k] != node[1][k])
        other, above, at = node[1][depth], None, self.root
        while at[0] < depth:
            above, at = at, at[1][string[at[0]]]
        if at[0] == depth:
            at[1][string[depth]] = leaf
            return
        branch = [depth, {string[depth]: leaf, other: at}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def groups(self) -> list[list[int]]:
        """Members with equal strings, in the order of the strings."""
        out, waiting = [], [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if node[0] == self.length:
                out.append(node[2])
            else:
                waiting.extend(node[1][b] for b in sorted(node[1], reverse=True))
        return out


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), dtype=np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k : k + len(text)]
    return out


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `length` bytes, all inside the text.

    Returns the order, and the places in it where a string differs from the one before. Groups that agree so far
    are sorted by their next eight bytes until SHALLOW bytes are compared. Of the rest, a group whose members
    are all equal needs no branch, and the others are ordered by a blind trie.
    """
    words = _words(text)
    order = np.argsort(words[starts], kind="stable")
    new = np.ones(len(starts), dtype=bool)
    new[1:] = np.diff(words[starts[order]]) != 0
    shallow = min(SHALLOW, length - length % 8)
    tied = lambda: np.flatnonzero(~new | ~np.append(new[1:], True))
    for depth in range(8, shallow, 8):
        at = tied()
        group, key = np.cumsum(new)[at], words[starts[order[at]] + depth]
        ranked = np.lexsort([key, group])
        order[at] = order[at][ranked]
        key = key[ranked]
        new[at[1:]] |= (key[1:] != key[:-1]) & ~new[at[1:]]
    at = tied()
    if not len(at):
        return order, new
    first = at[new[at]]
    group = np.searchsorted(first, at, side="right") - 1
    differs = np.zeros(len(at), dtype=bool)
    for depth in [*range(shallow, length - 7, 8), length - 8]:
        key = words[starts[order] + depth]
        differs |= key[at] != key[first[group]]
    for g in np.unique(group[differs]):
        own = at[group == g] if len(first) < 64 else at[slice(*np.searchsorted(group, [g, g + 1]))]
        trie = BlindTrie(length)
        for member in order[own]:
            trie.insert(text[starts[member] : starts[member] + length].tobytes(), member)
        groups = trie.groups()
        order[own] = np.concatenate(groups)
        new[own] = False
        new[own[np.cumsum([0, *map(len, groups[:-1])])]] = True
    return order, new

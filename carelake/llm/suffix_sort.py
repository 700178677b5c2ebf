"""Deep-shallow sorting of equally long byte strings."""

from __future__ import annotations

import numpy as np

#: Bytes that the multikey quicksort looks at; strings still tied then go to blind tries.
SHALLOW = 80


def trie_order(strings: list[bytes]) -> list[int]:
    """Places of the strings in sorted order, by a blind trie.

    An inner node holds only the depth at which its strings part and a child for each byte there. A
    new string follows these bytes down to any leaf, is compared with that one string, and so finds
    the depth where it leaves the trie. Equal strings share a leaf, in the order given.
    """
    root: list = [None, [0]]  # a leaf is [None, places], an inner node [depth, {byte: node}]
    size = 8 * len(strings[0])
    for i in range(1, len(strings)):
        s = strings[i]
        node = root
        while node[0] is not None:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        if s == other:
            node[1].append(i)
            continue
        depth = (size - (int.from_bytes(s) ^ int.from_bytes(other)).bit_length()) // 8
        node = root
        while node[0] is not None and node[0] < depth:
            node = node[1][s[node[0]]]
        if node[0] == depth:
            node[1][s[depth]] = [None, [i]]
        else:
            node[:] = [depth, {other[depth]: node[:], s[depth]: [None, [i]]}]
    order, stack = [], [root]
    while stack:
        depth, below = stack.pop()
        if depth is None:
            order += below
        else:
            stack += [below[b] for b in sorted(below, reverse=True)]
    return order


def deep_shallow_sort(rows: np.ndarray, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows of a byte matrix, and how many bytes each shares with the one before it.

    Multikey quicksort with eight bytes as one character: all groups that are tied so far are split
    by their next character in one pass. Groups tied beyond ``shallow`` bytes are ordered by tries.
    """
    n, width = rows.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    words = padded.view(">u8")
    order, group, tied = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    for k in range(min(-(-shallow // 8), words.shape[1])):
        if not len(tied):
            break
        word = words[order[tied], k].astype(np.uint64)
        by = np.lexsort((word, group[tied]))
        order[tied] = order[tied][by]
        word, own = word[by], group[tied]
        new = np.r_[True, (own[1:] != own[:-1]) | (word[1:] != word[:-1])]
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        ends = np.r_[np.flatnonzero(new), len(tied)]
        tied = tied[np.repeat(np.diff(ends) > 1, np.diff(ends))]
    if len(tied) and shallow < width:
        starts = np.flatnonzero(np.r_[True, group[tied][1:] != group[tied][:-1]])
        for a, b in zip(starts, np.r_[starts[1:], len(tied)]):
            at = tied[a:b]
            members = np.sort(order[at])
            order[at] = members[trie_order([r.tobytes() for r in rows[members]])]
    shared = np.zeros(n, np.int64)
    for a in range(1, n, 100_000):
        differ = rows[order[a:a + 100_000]] != rows[order[a - 1:a - 1 + len(order[a:a + 100_000])]]
        shared[a:a + 100_000] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, shared

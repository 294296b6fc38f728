"""Suffix order by deep-shallow sorting.

Strings are first ordered by multikey quicksort, one byte at a time, down to a shallow
depth.  Groups that still agree there have long common prefixes; a blind trie orders
them, which looks only at the bytes where its strings part and compares each new string
in full just once.
"""

from __future__ import annotations

SHALLOW = 8


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else -1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes agree."""
    low, high = known, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class _Fork:
    """Inner node of a blind trie: where its strings part, and the branches by next byte."""

    __slots__ = ("depth", "branches")

    def __init__(self, depth: int, branches: dict):
        self.depth, self.branches = depth, branches


def _blind_trie(strings: list[bytes], group: list[int], depth: int, order: list[int], shared: list[int]) -> None:
    """Append the order of ``group``; ``shared`` gets each string's common prefix with the one before."""
    root = [group[0]]
    for i in group[1:]:
        text, node = strings[i], root
        while isinstance(node, _Fork):  # blind descent to any string that could be close
            node = node.branches.get(_byte(text, node.depth)) or next(iter(node.branches.values()))
        other = strings[node[0]]
        same = common_prefix(text, other, depth)
        if same == len(text) == len(other):
            node.append(i)
            continue
        above, node = None, root
        while isinstance(node, _Fork) and node.depth < same:
            above, node = node, node.branches[_byte(text, node.depth)]
        if isinstance(node, _Fork) and node.depth == same:
            node.branches[_byte(text, same)] = [i]
            continue
        fork = _Fork(same, {_byte(other, same): node, _byte(text, same): [i]})
        if above is None:
            root = fork
        else:
            above.branches[_byte(text, above.depth)] = fork
    stack = [(root, None)]
    while stack:
        node, before = stack.pop()
        if isinstance(node, _Fork):
            parts = sorted(node.branches.items(), reverse=True)
            stack += [(branch, node.depth) for _, branch in parts[:-1]]
            stack.append((parts[-1][1], before))
            continue
        for k, i in enumerate(node):
            order.append(i)
            shared.append(len(strings[i]) if k else (-1 if before is None else before))


def suffix_order(strings: list[bytes], depth: int = 0, shallow: int = SHALLOW) -> tuple[list[int], list[int]]:
    """Order of strings that agree in their first ``depth`` bytes, and common prefixes of neighbours.

    The second list holds, for every place in the order, the length of the prefix shared with
    the string before; the first place has ``depth``.
    """
    order: list[int] = []
    shared: list[int] = []
    limit = depth + shallow
    stack = [(list(range(len(strings))), depth, depth)]
    while stack:
        group, at, before = stack.pop()  # before: prefix shared with what precedes the group
        first = len(shared)
        if len(group) == 1:
            order.append(group[0])
            shared.append(before)
            continue
        if at >= limit:
            _blind_trie(strings, group, min(at, len(strings[group[0]])), order, shared)
            shared[first] = before
            continue
        pivot = _byte(strings[group[len(group) // 2]], at)
        less, equal, more = [], [], []
        for i in group:
            byte = _byte(strings[i], at)
            (less if byte < pivot else equal if byte == pivot else more).append(i)
        # All three parts agree up to ``at``; strings that end here are equal.
        if pivot < 0:
            parts = [(equal, limit, at), (more, at, at)]
        else:
            parts = [(less, at, at), (equal, at + 1, at), (more, at, at)]
        parts = [part for part in parts if part[0]]
        parts[0] = (*parts[0][:2], before)
        stack += reversed(parts)
    return order, shared

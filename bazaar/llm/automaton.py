"""Deterministic automata over bytes, compiled from regular expressions.

An expression may hold single bytes, ``\\xHH``, classes such as ``[A-Za-z0-9_-]``, groups, ``|``,
``?``, ``*``, ``+`` and ``{m}``, ``{m,}`` or ``{m,n}``.
"""

from __future__ import annotations

import re

import numpy as np

# A syntax tree: a set of bytes, ("all", parts), ("any", choices) or ("times", part, least, most or None).
Tree = frozenset | tuple


def parse(text: str, any_case: bool = False) -> Tree:
    """The syntax tree of an expression; with ``any_case``, letters also match their other case."""
    at = 0

    def byte() -> int:
        nonlocal at
        if text[at] == "\\":
            if text[at + 1] == "x":
                at += 4
                return int(text[at - 2 : at], 16)
            at += 1
        at += 1
        return ord(text[at - 1])

    def letters(found: set[int]) -> frozenset:
        if any_case:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
        return frozenset(found)

    def single() -> Tree:
        nonlocal at
        if text[at] == "(":
            at += 1
            inner = choice()
            at += 1
            return inner
        if text[at] != "[":
            return letters({byte()})
        at += 1
        found: set[int] = set()
        while text[at] != "]":
            low = high = byte()
            if text[at] == "-" and text[at + 1] != "]":
                at += 1
                high = byte()
            found |= set(range(low, high + 1))
        at += 1
        return letters(found)

    def series() -> Tree:
        nonlocal at
        parts = []
        while at < len(text) and text[at] not in "|)":
            part = single()
            if count := re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(text, at):
                at = count.end()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(count[0], (0, 0))
                if count[1]:
                    least = int(count[1])
                    most = int(count[3]) if count[3] else None if count[2] else least
                part = ("times", part, least, most)
            parts.append(part)
        return ("all", parts)

    def choice() -> Tree:
        nonlocal at
        choices = [series()]
        while at < len(text) and text[at] == "|":
            at += 1
            choices.append(series())
        return ("any", choices)

    return choice()


def reverse(tree: Tree) -> Tree:
    """The tree that matches the same bytes read backwards."""
    if isinstance(tree, frozenset):
        return tree
    if tree[0] == "times":
        return ("times", reverse(tree[1]), *tree[2:])
    parts = [reverse(part) for part in tree[1]]
    return (tree[0], parts[::-1] if tree[0] == "all" else parts)


class Automaton:
    """A minimal automaton for several expressions at once.

    ``step[state + group]`` is the next state, where ``groups`` maps each byte to its group and
    states are multiples of the number of groups.  States from ``accepting`` on end a match, and
    ``matched[state]`` lists the expressions that do.  With ``search``, a match may start anywhere.
    """

    def __init__(self, trees: list[Tree], search: bool):
        self.free: list[list[int]] = []  # moves that read nothing
        self.moves: list[tuple[frozenset, int] | None] = []
        start = self._state()
        ends = {}
        for k, tree in enumerate(trees):
            ends[self._add(tree, start)] = k
        if search:
            self.moves[start] = (frozenset(range(256)), start)
        self._determine(start, ends)

    def _state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def _add(self, tree: Tree, start: int) -> int:
        """Add states that lead from ``start`` over a match of ``tree`` to the returned one."""
        first, end = self._state(), self._state()
        self.free[start].append(first)
        if isinstance(tree, frozenset):
            self.moves[first] = (tree, end)
        elif tree[0] == "any":
            for part in tree[1]:
                self.free[self._add(part, first)].append(end)
        elif tree[0] == "all":
            for part in tree[1]:
                first = self._add(part, first)
            self.free[first].append(end)
        else:
            _, part, least, most = tree
            for _ in range(least):
                first = self._add(part, first)
            if most is None:
                loop = self._state()
                self.free[first].append(loop)
                self.free[self._add(part, loop)].append(loop)
                self.free[loop].append(end)
            else:
                for _ in range(most - least):
                    self.free[first].append(end)
                    first = self._add(part, first)
                self.free[first].append(end)
        return end

    def _closure(self, states: set[int]) -> frozenset:
        todo, found = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)

    def _determine(self, start: int, ends: dict[int, int]) -> None:
        """Subset construction, then minimisation by refining groups of like states."""
        sets = sorted({m[0] for m in self.moves if m}, key=sorted)
        kinds = np.array([[b in s for s in sets] for b in range(256)])
        _, examples, groups = np.unique(kinds, axis=0, return_index=True, return_inverse=True)
        groups = groups.ravel()
        subsets = {self._closure({start}): 0}
        table: list[list[int]] = []
        for subset in (queue := list(subsets)):
            row = []
            for byte in examples.tolist():
                after = self._closure({m[1] for s in subset if (m := self.moves[s]) and byte in m[0]})
                if after not in subsets:
                    subsets[after] = len(subsets)
                    queue.append(after)
                row.append(subsets[after])
            table.append(row)
        step = np.array(table)
        matched = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in queue]
        names = {m: k for k, m in enumerate(sorted(set(matched)))}
        block = np.array([names[m] for m in matched])
        while True:
            _, finer = np.unique(np.column_stack([block, block[step]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == block.max():
                break
            block = finer
        # States that end no match come first, so that one comparison tells them from the others.
        like = np.unique(block, return_index=True)[1]
        like = like[np.argsort([bool(matched[s]) for s in like], kind="stable")]
        order = np.empty(len(like), np.int64)
        order[block[like]] = np.arange(len(like))
        width = len(examples)
        self.groups = bytes(groups.astype(np.uint8))
        self.step = (order[block[step[like]]] * width).ravel().tolist()
        self.start = int(order[block[0]]) * width
        self.accepting = sum(not matched[s] for s in like) * width
        # The state that no match follows, if there is one.
        self.dead = next((k for k in range(0, self.accepting, width) if set(self.step[k : k + width]) == {k}), None)
        self.matched = {k * width: matched[s] for k, s in enumerate(like.tolist()) if matched[s]}

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """Each position after which a match may end, with the state there."""
        step, accepting, state, found = self.step, self.accepting, self.start, []
        for at, group in enumerate(data.translate(self.groups), 1):
            state = step[state + group]
            if state >= accepting:
                found.append((at, state))
        return found

    def longest(self, data: bytes) -> int:
        """The length of the longest match at the start of ``data``; 0 if there is none."""
        return max((at for at, _ in self.ends(data)), default=0)

    def longest_before(self, data: bytes, free: int, end: int) -> int:
        """The length of the longest match that reads backwards from ``end``, to ``free`` at most."""
        step, groups, accepting, dead = self.step, self.groups, self.accepting, self.dead
        state, size = self.start, 0
        for at in range(end - 1, free - 1, -1):
            state = step[state + groups[data[at]]]
            if state >= accepting:
                size = end - at
            elif state == dead:
                break
        return size

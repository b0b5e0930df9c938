"""A word lexicon as a minimal acyclic transducer held in flat, memory-mapped arrays.

Words share prefixes and suffixes. Every arc carries how many words sort before it, so
the sum along a path is the word's place in the sorted word list, which points at the
ids stored for the word. Arcs lie in one sorted array of (state, byte) keys, and whole
batches of words are looked up at once.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np


class _State:
    __slots__ = ("arcs", "final", "number")

    def __init__(self) -> None:
        self.arcs: dict[int, _State] = {}
        self.final = False
        self.number = -1


def compile_lexicon(words: dict[bytes, list[int]], path: str) -> None:
    """Write the transducer that maps each word to its ids to the file ``path``."""
    register: dict[tuple, _State] = {}

    def frozen(state: _State) -> _State:
        key = (state.final, *((byte, id(to)) for byte, to in state.arcs.items()))
        return register.setdefault(key, state)

    root, trail, before = _State(), [], b""
    ordered = sorted(words)
    for word in [*ordered, b""]:
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        while len(trail) > shared:  # the rest of the last word can no longer change
            parent, byte, state = trail.pop()
            parent.arcs[byte] = frozen(state)
        state = trail[-1][2] if trail else root
        for byte in word[shared:]:
            state.arcs[byte] = following = _State()
            trail.append((state, byte, following))
            state = following
        state.final |= bool(word)
        before = word

    states, held = [root], {}
    root.number = 0
    for state in states:
        for to in state.arcs.values():
            if to.number < 0:
                to.number = len(states)
                states.append(to)

    def below(state: _State) -> int:
        """Words that end in or below a state; states are counted once, deepest first."""
        stack = [state]
        while stack:
            top = stack[-1]
            missing = [to for to in top.arcs.values() if to.number not in held]
            if missing:
                stack.extend(missing)
            else:
                held[stack.pop().number] = top.final + sum(held[to.number] for to in top.arcs.values())
        return held[state.number]

    below(root)
    keys, targets, skips = [], [], []
    for state in states:
        skip = int(state.final)
        for byte, to in sorted(state.arcs.items()):
            keys.append(state.number << 8 | byte)
            targets.append(to.number)
            skips.append(skip)
            skip += held[to.number]
    ids = [words[word] for word in ordered]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [np.array(keys), np.array(targets), np.array(skips),
             np.array([state.final for state in states]), ends, np.array([x for own in ids for x in own])]
    with Path(path).open("wb") as out:
        np.array([len(part) for part in parts], np.int64).tofile(out)
        for part in parts:
            part.astype(np.int64).tofile(out)


class Lexicon:
    """The transducer in the file ``path``, mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int64, "r")
        cuts = np.cumsum([6, *data[:6].tolist()])
        self.keys, self.targets, self.skips, self.final, self.ends, self.ids = (
            data[start:end] for start, end in zip(cuts, cuts[1:]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the sorted lexicon, -1 for an unknown word."""
        if not len(self.keys):
            return np.full(len(words), -1)
        text = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        state, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive, depth = np.flatnonzero(lengths), 0
        known = np.zeros(len(words), bool)
        while len(alive):
            key = state[alive] << 8 | text[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            alive, arc, depth = alive[found], arc[found], depth + 1
            state[alive] = self.targets[arc]
            place[alive] += self.skips[arc]
            over = lengths[alive] == depth
            known[alive[over]] = self.final[state[alive[over]]] > 0
            alive = alive[~over]
        return np.where(known, place, -1)

    def outputs(self, places: np.ndarray) -> list[np.ndarray]:
        """The ids of the words at ``places``."""
        return [self.ids[start:end] for start, end in
                zip(self.ends[places].tolist(), self.ends[places + 1].tolist())]

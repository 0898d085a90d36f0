"""An automaton of merge rules, compiled into integer tables.

The automaton reads tokens.  It starts with one state that every symbol leads
back to, so that any sequence of single symbols is accepted.  Each merge
``(a, b)`` then applies one gadget: the state behind ``a`` is split into a copy
that no longer accepts ``b``, and a new arc ``ab`` runs wherever ``a`` did, to the
state behind ``b``.  After the last merge the automaton accepts exactly one
spelling of every word, the one that applying the merges by rank gives.

Only few states differ in the end.  A state is stored as the labels that it
refuses, each with the time it was refused; a label made by a merge inherits what
was refused of its left part before it existed.
"""

from __future__ import annotations

import numpy as np

WORD_END = "</w>"
# The last byte of a word is a symbol of its own: merges tell it apart.
LAST, SYMBOLS = 256, 512


class Table:
    """A hash table from non-negative integers below 2**44 to integers below 2**19,
    read for whole arrays at once.  A missing key gives -1."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(3 * len(keys)).bit_length())
        self.cells = np.full(1 << self.bits, -1, np.int64)
        entries, slots, left = keys << 19 | values, self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.cells[slots[left]] < 0]
            self.cells[slots[free]] = entries[free]
            left = left[self.cells[slots[left]] != entries[left]]
            slots[left] = slots[left] + 1 & len(self.cells) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        cells = self.cells[slots]
        found = np.where(cells >> 19 == keys, cells & (1 << 19) - 1, -1)
        left = np.flatnonzero((found < 0) & (cells >= 0))
        while len(left):
            slots[left] = slots[left] + 1 & len(self.cells) - 1
            cells = self.cells[slots[left]]
            hit = cells >> 19 == keys[left]
            found[left[hit]] = cells[hit] & (1 << 19) - 1
            left = left[~hit & (cells >= 0)]
        return found


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Automaton:
    """The tables of a ranked merge list, and the spelling of words with them.

    ``ids`` gives the number of every label; ``merges`` are pairs of labels."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        n = max(ids.values()) + 1
        self.labels = n
        self.left, self.made = np.full(n, -1, np.int32), np.full(n, len(merges), np.int32)
        behind: dict[int, tuple | None] = {}  # chain of gadgets: (refused label, time, older chain)
        for time, (a, b) in enumerate(merges):
            a, b, joined, behind_b = ids[a], ids[b], ids[a + b], behind.get(ids[b])
            behind[a] = (b, time, behind.get(a))
            if self.left[joined] < 0:
                self.left[joined], self.made[joined] = a, time
                behind[joined] = behind_b
        self._number_states(behind)
        self._file_labels({label: i for label, i in ids.items()
                           if self.left[i] >= 0 or len(label.removesuffix(WORD_END)) == 1})

    def _number_states(self, behind: dict[int, tuple | None]) -> None:
        """Labels with the same chain lead to the same state.  State 0 is the start."""
        self.state, numbers, keys, times = np.ones(self.labels, np.int32), {id(None): 1}, [], []
        for label, chain in behind.items():
            new = id(chain) not in numbers
            number = self.state[label] = numbers.setdefault(id(chain), len(numbers) + 1)
            if new:
                refused = {}
                while chain:
                    refused[chain[0]], chain = chain[1], chain[2]  # the oldest refusal counts
                keys += [number * self.labels + b for b in refused]
                times += refused.values()
        self.refused = Table(np.array(keys, np.int64), np.array(times, np.int64))

    def _file_labels(self, ids: dict[str, int]) -> None:
        """A tree of all labels by their symbols: node and symbol lead to a node."""
        byte = {c: b for b, c in enumerate(byte_symbols())}
        arcs, label_at = {}, [-1]
        for label, i in ids.items():
            symbols, node = [byte[c] for c in label.removesuffix(WORD_END)], 0
            symbols[-1] += LAST * label.endswith(WORD_END)
            for symbol in symbols:
                node = arcs.setdefault(node * SYMBOLS + symbol, len(label_at))
                if node == len(label_at):
                    label_at.append(-1)
            label_at[node] = i
        self.arcs = Table(np.array(list(arcs), np.int64), np.array(list(arcs.values()), np.int64))
        self.label_at = np.array(label_at, np.int32)

    def accepts(self, state: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Whether an arc ``label`` leaves ``state``, for each pair."""
        accepted, left = np.ones(len(state), bool), np.arange(len(state))
        part, until = label, self.made[label] * 0 + len(self.made)
        while len(left):
            time = self.refused[state.astype(np.int64) * self.labels + part]
            refused = (time >= 0) & (time <= until)
            accepted[left[refused]] = False
            on = ~refused & (self.left[part] >= 0)
            left, state, until, part = left[on], state[on], self.made[part[on]], self.left[part[on]]
        return accepted

    def _arcs_of(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every label that the symbols spell somewhere: first and last place, label."""
        found, place = [], np.arange(len(symbols))
        node, length = np.zeros(len(symbols), np.int64), 0
        while len(place):
            node = self.arcs[node * SYMBOLS + symbols[place + length]]
            on = node >= 0
            place, node = place[on], node[on]
            label = self.label_at[node]
            full = label >= 0
            found.append((place[full], place[full] + length, label[full]))
            length += 1
            on = place + length < len(symbols)
            place, node = place[on], node[on]
        return tuple(map(np.concatenate, zip(*found)))

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The labels on the only accepted path of every word, one after another, and
        their number by word.  Words are not empty.

        All words advance together, one symbol at a time: at each place exactly one
        label arrives from a state that accepts it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        symbols[ends - 1] += LAST
        within = np.arange(len(symbols)) - np.repeat(ends - lengths, lengths)
        first, last, label = self._arcs_of(symbols)
        step = within[last]
        order = np.argsort(step.astype(np.uint16) if lengths.max() < 1 << 16 else step, kind="stable")
        first, last, label = first[order], last[order], label[order]
        state = np.zeros(len(symbols) + 1, np.int32)  # behind each place; the start of a word is 0
        arrived, since = np.zeros(len(symbols), np.int32), np.zeros(len(symbols), np.int64)
        begins = within[first] == 0
        stop = 0
        for count in np.bincount(step):
            run = slice(stop, stop := stop + count)
            ok = self.accepts(np.where(begins[run], 0, state[first[run] - 1]), label[run])
            at, with_label = last[run][ok], label[run][ok]
            arrived[at], since[at], state[at] = with_label, first[run][ok], self.state[with_label]
        used, place = np.zeros(len(symbols), bool), ends - 1
        start = ends - lengths
        while len(place):
            used[place] = True
            on = since[place] > start
            start, place = start[on], since[place[on]] - 1
        return arrived[used], np.add.reduceat(used, ends - lengths, dtype=np.int64)

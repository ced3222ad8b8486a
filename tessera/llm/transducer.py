"""A minimal acyclic transducer: a sorted word list that gives each word its place in the list."""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

#: Letter codes: the end of a word, and bytes that stand in no listed word.
END, UNKNOWN = 0, 1
#: The state that no listed word leads to.
DEAD = 0


class Transducer:
    """Maps each of a sorted list of distinct, non-empty words to its ordinal, from 0.

    Words share their beginnings and, where equal states are merged, their
    endings. Every edge knows how many listed words sort before those that go
    along it; the sum over a word's edges is its ordinal.
    """

    def __init__(self, words: Iterable[bytes]):
        merged: dict[tuple, int] = {}
        open_states: list[list] = [[False, []]]  # along the last word: does a word end here, and the edges to closed states
        last = b""

        def close(depth: int) -> int:
            """Merge the states below ``depth`` with equal ones; later words can't change them."""
            for letter in reversed(last[depth:]):
                final, edges = open_states.pop()
                state = merged.setdefault((final, tuple(edges)), len(merged) + 1)
                open_states[-1][1].append((letter, state))

        for word in words:
            shared = len(commonprefix([last, word]))
            close(shared)
            open_states += [[False, []] for _ in word[shared:]]
            open_states[-1][0], last = True, word
        close(0)
        final, edges = open_states[0]
        self.root = merged.setdefault((final, tuple(edges)), len(merged) + 1)

        used = sorted({letter for _, edges in merged for letter, _ in edges})
        self.letters = np.full(256, UNKNOWN, np.uint8 if len(used) < 250 else np.uint16)
        self.letters[used] = np.arange(2, len(used) + 2)
        self.letters[0] = END
        shape = len(merged) + 1, len(used) + 2
        self.next, self.before = np.full(shape, DEAD, np.int32), np.zeros(shape, np.int32)
        self.final = np.zeros(len(merged) + 1, bool)
        below = [0] * (len(merged) + 1)  # listed words that end at or below a state
        for (final, edges), state in merged.items():
            self.final[state], passed = final, int(final)
            for letter, target in edges:
                code = self.letters[letter]
                self.next[state, code], self.before[state, code] = target, passed
                passed += below[target]
            below[state] = passed

    def ordinals(self, text: bytes) -> np.ndarray:
        """The ordinal of each word of ``text``, in which a zero byte ends every word; -1 for words not listed."""
        raw = np.frombuffer(text, np.uint8)
        letters, ends = self.letters[raw], np.flatnonzero(raw == 0)
        out = np.full(len(ends), -1, np.int64)
        word, at = np.arange(len(ends)), np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
        state, ordinal = np.full(len(ends), self.root), np.zeros(len(ends), np.int64)
        while len(word):  # all words take one step at a time
            letter = letters[at]
            done = (letter == END) & self.final[state]
            out[word[done]] = ordinal[done]
            ordinal += self.before[state, letter]
            state = self.next[state, letter]
            live = state != DEAD
            word, at, state, ordinal = word[live], at[live] + 1, state[live], ordinal[live]
        return out

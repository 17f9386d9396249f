"""Consistent phrases by recompression, and the anchors they give to word windows.

A text starts as a sequence of word names. Rounds of naming shorten it: runs of
equal neighbours get one name, then pairs do. For pairs, a bit of its hash makes
each name a left or a right one, and a left name followed by a right one becomes
a new name. New names are hashes of what they stand for, so equal pairs get equal
names in every task without an exchange, and equal passages are cut into equal
phrases wherever they occur, apart from their rims.

How far the rims reach is known exactly: each phrase carries the span of words
that decided it, and any text with these words has the same phrase there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Rounds of naming pairs. After them a phrase has about six words.
ROUNDS = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Phrases(NamedTuple):
    """Names in text order, and the span of words (``low`` up to ``high``) that decided each.

    A rim stands before, between and behind texts. Its span reaches over both
    sides, so no passage inside one text holds it or what it decided.
    """

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rim: np.ndarray


def words_as_phrases(words: np.ndarray, ends: np.ndarray) -> Phrases:
    """``words`` holds the names of all words, ``ends`` where each text ends."""
    cuts = np.append(0, ends)
    place = np.arange(len(words))
    return Phrases(
        np.insert(words, cuts, 0),
        np.insert(place, cuts, cuts - 1),
        np.insert(place + 1, cuts, cuts + 1),
        np.insert(np.zeros(len(words), bool), cuts, True),
    )


def name_runs(p: Phrases) -> Phrases:
    """Give each run of equal neighbours one name. What stands beside a run shows where it ends."""
    first = np.append(True, (p.names[1:] != p.names[:-1]) | p.rim[1:] | p.rim[:-1])
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(first)) - 1
    count = (ends - starts + 1).astype(np.uint64)
    names = np.where(count > 1, mixed(p.names[starts] + count * _STEP), p.names[starts])
    low, high, rim = p.low[np.maximum(starts - 1, 0)], p.high[np.minimum(ends + 1, len(first) - 1)], p.rim[starts]
    return Phrases(names, np.where(rim, p.low[starts], low), np.where(rim, p.high[starts], high), rim)


def name_pairs(p: Phrases, salt: int) -> Phrases:
    """Give each left name and the right name behind it one name.

    A left name that stays alone was decided by the name behind it, a right one by the name before it.
    """
    left = (mixed(p.names + np.uint64(salt * int(_STEP) % 2**64)) & np.uint64(1)).astype(bool)
    joins = np.append(left[:-1] & ~left[1:] & ~p.rim[:-1] & ~p.rim[1:], False)
    after = np.append(np.arange(1, len(left)), len(left) - 1)
    before = np.maximum(np.arange(-1, len(left) - 1), 0)
    names = np.where(joins, mixed(mixed(p.names + _STEP) ^ p.names[after]), p.names)
    low = np.where(left | p.rim, p.low, p.low[before])
    high = np.where(left & ~p.rim, p.high[after], p.high)
    keep = np.append(True, ~joins[:-1])
    return Phrases(names[keep], low[keep], high[keep], p.rim[keep])


def phrases(words: np.ndarray, ends: np.ndarray) -> Phrases:
    """The phrases of texts that lie end to end."""
    found = name_runs(words_as_phrases(words, ends))
    for salt in range(ROUNDS):
        found = name_pairs(found, salt)
    return found


def anchors(p: Phrases, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words the phrase with the least name among those it decides, or -1.

    ``starts`` are the first words of the windows, in order. Equal windows
    decide equal phrases, so they choose the same one.
    """
    first = np.searchsorted(p.low, starts, "left")
    last = np.searchsorted(p.high, starts + length, "right") - 1
    found = np.full(len(starts), -1)
    least, reach = np.arange(len(p.names)), 1
    while len(least):  # ``least[i]`` is the least of the ``reach`` phrases from i on
        here = (last - first + 1 >= reach) & (last - first + 1 < 2 * reach)
        a, b = least[first[here]], least[last[here] - reach + 1]
        found[here] = np.where(p.names[a] <= p.names[b], a, b)
        a, b = least[:-reach], least[reach:]
        least, reach = np.where(p.names[a] <= p.names[b], a, b), 2 * reach
        if reach > length:
            break
    return found


class Passages:
    """Hashes of any passage of a word sequence, two of 64 bits each."""

    def __init__(self, words: np.ndarray):
        self.sums, self.inverse = [], []
        for base, names in zip(_BASES, (words, mixed(words))):
            powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), base)))
            self.sums.append(np.append(np.uint64(0), np.cumsum(names * powers[:-1], dtype=np.uint64)))
            back = np.uint64(pow(int(base), -1, 2**64))
            self.inverse.append(np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), back))))

    def hashes(self, which: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash ``which`` (0 or 1) of the words from ``start`` up to ``end``."""
        s = self.sums[which]
        return mixed((s[end] - s[start]) * self.inverse[which][start] + (end - start).astype(np.uint64) * _STEP)

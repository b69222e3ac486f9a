"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes, in numpy.

A suffix is *rising* if it is smaller than the one that starts a character later, else *falling*.
The rising suffixes right after a falling one are the seeds: once they are in order, the order of
all falling suffixes follows from them, and from those the order of all rising ones.  The seeds
themselves are put in order by the same induction on their first stretch (up to the next seed),
and stretches that tie are settled by the suffix array of the stretches' ranks, a text of at most half the length.

Induction goes through the buckets of equal first characters.  Consecutive buckets that put no
suffix into each other are worked on together, which takes few numpy calls; in short texts, where
little is gained by that, suffixes are placed one at a time.
"""

import numpy as np

SHORT = 30_000


def _by_character(characters: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative numbers."""
    if characters.itemsize <= 2:
        return np.argsort(characters, kind="stable")
    # The place in the low bits keeps equal numbers in order.
    keys = characters.astype(np.int64) << 32 | np.arange(len(characters))
    keys.sort()
    return keys & 0xFFFFFFFF


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last character is the smallest and counts as rising."""
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    step = np.append(text[differs[:-1]] < text[differs[:-1] + 1], True)
    return np.repeat(step, np.diff(differs, prepend=-1))


def _induce_singly(text: np.ndarray, known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The same as ``_induce``, one suffix at a time.

    Every bucket of equal first characters has room for its wanted suffixes and then its known ones.
    One pass over all buckets puts the suffix before each one it meets into the next free place of its bucket.
    """
    size = int(text.max()) + 1
    room, taken = np.bincount(text[wanted], minlength=size), np.bincount(text[known], minlength=size)
    starts = np.cumsum(room + taken) - room - taken
    slots = np.zeros(len(known) + room.sum(), np.int64)
    is_known = np.repeat(np.tile([False, True], size), np.stack([room, taken], axis=1).ravel())
    slots[is_known] = known
    slots, free, characters, follows = slots.tolist(), starts.tolist(), text.tolist(), wanted.tolist()
    for suffix in slots:
        # Before the first suffix stands the last one, which is never wanted.
        if follows[suffix - 1]:
            character = characters[suffix - 1]
            slots[free[character]] = suffix - 1
            free[character] += 1
    return np.array(slots, np.int32)[~is_known]


def _induce(text: np.ndarray, known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Order of the ``wanted`` suffixes, which are larger than their next one, from the ``known`` others in order."""
    if len(text) < SHORT:
        return _induce_singly(text, known, wanted)
    size = int(text.max()) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(text[wanted], minlength=size))])
    filled = starts[:-1].copy()
    out = np.full(starts[-1], -1, np.int32)
    known_starts = np.searchsorted(text[known], np.arange(size + 1))
    # The buckets from c on put suffixes into bucket reach[c] first; those before it can be taken together.
    reach = np.full(size, size)
    falls = np.flatnonzero(wanted[:-1] & (text[:-1] > text[1:]))
    pairs = np.sort(text[falls + 1].astype(np.int64) << 32 | text[falls])
    pairs = pairs[np.diff(pairs >> 32, prepend=-1) != 0]
    reach[pairs >> 32] = pairs & 0xFFFFFFFF
    reach = np.minimum.accumulate(reach[::-1])[::-1].tolist()

    def place(suffixes: np.ndarray) -> None:
        characters = text[suffixes]
        order = _by_character(characters)
        characters = characters[order]
        firsts = np.concatenate([[0], (characters[1:] != characters[:-1]).nonzero()[0] + 1])
        buckets, sizes = characters[firsts], np.concatenate([firsts[1:], [len(characters)]]) - firsts
        out[(filled[buckets] - firsts).repeat(sizes) + np.arange(len(characters))] = suffixes[order]
        filled[buckets] += sizes

    first = 0
    while first < size:
        end = reach[first]
        span = out[starts[first] : starts[end]]
        fresh = span[span >= 0]
        while len(fresh):  # runs of one character stay in their bucket
            fresh = fresh[fresh > 0]
            fresh = fresh[text[fresh - 1] == text[fresh]] - 1
            if len(fresh):
                place(fresh)
        seen = np.concatenate([span, known[known_starts[first] : known_starts[end]]])
        if end - first > 1:
            seen = seen[_by_character(text[seen])]
        seen = seen[seen > 0]
        before = seen[text[seen - 1] > text[seen]] - 1
        if len(before):
            place(before)
        first = end
    return out


def _complete(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All falling and all rising suffixes in order, from the seeds in order."""
    falling = _induce(text, seeds, ~rising)
    wanted = rising.copy()
    wanted[-1] = False  # nothing follows the last character; it comes first
    mirrored = _induce(text.max() - text, falling[::-1], wanted)
    return falling, np.append(np.int32(len(text) - 1), mirrored[::-1])


def _stretch_ranks(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each seed's stretch, by place in ``order``; equal stretches share one."""
    length = np.zeros(len(text), np.int32)
    length[seeds[:-1]] = np.diff(seeds)
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    at, k = np.flatnonzero(same), 0
    while len(at):
        equal = text[a[at] + k] == text[b[at] + k]
        same[at[~equal]] = False
        at = at[equal]
        at, k = at[length[a[at]] > k], k + 1
    return np.concatenate([[0], np.cumsum(~same)])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.  The last number of ``text`` must be smaller than all others."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]).astype(np.int32) + 1
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    ordered = _complete(text, rising, seeds[_by_character(text[seeds])])[1]
    ordered = ordered[is_seed[ordered]]
    ranks = _stretch_ranks(text, seeds, ordered)
    tied = np.bincount(ranks)[ranks] > 1
    if tied.any():
        reduced, open_ = np.empty(len(text), np.int32), np.zeros(len(text), bool)
        reduced[ordered], open_[ordered] = ranks, tied
        # A rank of its own settles every comparison, so what follows it matters only if it is open itself.
        open_ = open_[seeds]
        kept = open_ | np.append(False, open_[:-1])
        kept[-1] = True
        again = suffix_array(reduced[seeds[kept]])
        ordered[tied] = seeds[kept][again[open_[kept][again]]]
    falling, rising = _complete(text, rising, ordered)
    both = np.concatenate([falling, rising])
    return both[_by_character(text[both])]


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int, breaks: np.ndarray) -> np.ndarray:
    """For each place in the text, how far its suffix agrees with the one before it in ``order``.

    Where both suffixes follow equal characters, the length is one less than at the place before, so
    only the other places and ``breaks`` are compared, ``longest`` characters far at most.  Lengths are
    exact up to the character that lies ``longest`` after the last of these places.
    """
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    places = np.arange(len(text), dtype=np.int32)
    follows = (places > 0) & (before > 0)
    follows[follows] = text[places[follows] - 1] == text[before[follows] - 1]
    follows[breaks] = False
    compared = np.flatnonzero(~follows)
    length = np.zeros(len(compared), np.int32)
    at = np.flatnonzero(before[compared] >= 0)
    a, b = compared[at], before[compared][at]
    for k in range(longest):
        inside = np.maximum(a, b) + k < len(text)
        at, a, b = at[inside], a[inside], b[inside]
        equal = text[a + k] == text[b + k]
        at, a, b = at[equal], a[equal], b[equal]
        if not len(at):
            break
        length[at] = k + 1
    sizes = np.diff(compared, append=len(text))
    return np.repeat(length + compared, sizes) - places

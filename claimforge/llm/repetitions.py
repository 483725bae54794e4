"""Periodic runs in texts: stretches of words that repeat themselves with some period.

A run of period p covers two neighbours on the grid 0, p, 2p, ..., and their
words are equal.  So the grid pairs of all periods, a harmonic sum of them, give
every run a candidate.  How far the repetition reaches from a pair is asked of a
grammar made by recompression: equal neighbours are replaced by one symbol for
the block, then pairs of a left and a right symbol by one symbol for the pair,
and so on until a single symbol is left.  Equal stretches are compressed alike
except near their ends, so a question climbs the levels while the symbols at the
two places agree, and comes down again to the first words that differ.

Texts are worked on many at a time, as one row of numbers with a different
separator after each text.  A text's memory and time grow with its own length
(times its logarithm for the grid), whatever other texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
SLICE_WORDS = 250_000
SLICE_PAIRS = 2_000_000
PAD = 4


@dataclass(frozen=True)
class Level:
    """The symbols of one level, and how the next level groups them."""

    symbols: np.ndarray
    words: np.ndarray  # words below each symbol
    group: np.ndarray  # each symbol's place on the next level
    starts: np.ndarray  # the first symbol of each group, and the end of the last
    blocks: bool  # groups are blocks of equal symbols, else pairs

    def mirrored(self) -> "Level":
        n, groups = len(self.symbols), len(self.starts) - 1
        return Level(self.symbols[::-1], self.words[::-1], groups - 1 - self.group[::-1], n - self.starts[::-1], self.blocks)


def _grouped(symbols: np.ndarray, words: np.ndarray, is_start: np.ndarray, blocks: bool) -> Level:
    starts = np.append(np.flatnonzero(is_start), len(symbols))
    return Level(symbols, words, np.cumsum(is_start) - 1, starts, blocks)


def _named(symbols: np.ndarray, level: Level, second: np.ndarray, next_name: int) -> tuple[np.ndarray, int]:
    """The next level's symbols: single ones keep their names, equal groups get one new name."""
    out = symbols[level.starts[:-1]].copy()
    joined = np.flatnonzero(np.diff(level.starts) > 1)
    keys = np.stack([out[joined], second[joined]], axis=1)
    _, names = np.unique(keys[:, 0] * np.int64(keys.max() + 1) + keys[:, 1], return_inverse=True)
    out[joined] = next_name + names
    return out, next_name + int(names.max()) + 1


def recompress(text: np.ndarray) -> list[Level]:
    """The levels of the run-length grammar of ``text``, up to a single symbol."""
    _, symbols = np.unique(text, return_inverse=True)
    symbols = symbols.astype(np.int64)
    words, next_name, levels, salt = np.ones(len(symbols), np.int64), int(symbols.max()) + 1, [], 0
    while len(symbols) > 1:
        is_start = np.append(True, symbols[1:] != symbols[:-1])
        if not is_start.all():
            level = _grouped(symbols, words, is_start, blocks=True)
            symbols, next_name = _named(symbols, level, np.diff(level.starts), next_name)
            words = np.add.reduceat(words, level.starts[:-1])
            levels.append(level)
            continue
        # A mixed-up bit of its name puts a symbol on the left or the right side.
        salt += 1
        mixed = (symbols + salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        left = ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17)) & np.uint64(1) == 1
        one, other = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
        pairs = one if one.sum() >= other.sum() else other
        if not pairs.any():
            continue
        level = _grouped(symbols, words, np.append(True, ~pairs), blocks=False)
        last = symbols[level.starts[1:] - 1]
        symbols, next_name = _named(symbols, level, last, next_name)
        words = np.add.reduceat(words, level.starts[:-1])
        levels.append(level)
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from the places ``a`` and ``b`` on are equal, for each pair of different places.

    The text must end with a word that it has only once.
    """
    matched, query = np.zeros(len(a), np.int64), np.arange(len(a))
    stopped = []  # by level: queries whose symbols differ there, and their places
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        stopped.append([(query[~same], a[~same], b[~same])])
        query, a, b = query[same], a[same], b[same]
        # Places inside a group move to its end; then both start groups, or they differ.
        inside = (level.starts[level.group[a]] != a) | (level.starts[level.group[b]] != b)
        step = np.where(inside, np.minimum(level.starts[level.group[a] + 1] - a, level.starts[level.group[b] + 1] - b), 0)
        matched[query] += step * level.words[a]
        a, b = a + step, b + step
        up = (level.starts[level.group[a]] == a) & (level.starts[level.group[b]] == b)
        stopped[-1].append((query[~up], a[~up], b[~up]))
        query, a, b = query[up], level.group[a[up]], level.group[b[up]]
        if not len(query):
            break
    query = a = b = np.zeros(0, np.int64)
    for k in reversed(range(len(stopped))):
        if len(query):  # from different symbols above to the first different ones here
            level = levels[k]
            ends_a, ends_b = level.starts[a + 1], level.starts[b + 1]
            a, b = level.starts[a], level.starts[b]
            same = level.symbols[a] == level.symbols[b]
            step = np.where(same, np.minimum(ends_a - a, ends_b - b) if level.blocks else 1, 0)
            matched[query] += step * level.words[a]
            a, b = a + step, b + step
        query, a, b = (np.concatenate(x) for x in zip((query, a, b), *stopped[k], strict=True))
    return matched


def _grid_pairs(text: np.ndarray, ends: np.ndarray, lengths: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of grid pairs that a run may cover, some millions at a time.

    Texts come longest first, so those long enough for a period are the first ones.
    """
    held, n_held = [], 0
    longest = int(lengths[0])
    near = min(min_words // 4, PAD)  # a run has min_words / 2 equal pairs in a row, so this many on one side of each
    enough = np.searchsorted(-lengths, -np.maximum(2 * np.arange(longest // 2 + 1), min_words), side="right")
    for p in range(1, longest // 2 + 1):
        if not enough[p]:
            break
        until = ends[enough[p] - 1]
        at = np.flatnonzero(text[PAD:until - p:p] == text[PAD + p:until:p]) * p + PAD
        if len(at):
            held.append((at, p))
            n_held += len(at)
        if n_held >= SLICE_PAIRS:
            yield _probed(text, held, near)
            held, n_held = [], 0
    if held:
        yield _probed(text, held, near)


def _probed(text: np.ndarray, held: list[tuple[np.ndarray, int]], near: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.concatenate([a for a, _ in held])
    period = np.repeat([p for _, p in held], [len(a) for a, _ in held])
    ahead = behind = np.ones(len(at), bool)
    for d in range(1, near + 1):
        ahead = ahead & (text[at + d] == text[at + period + d])
        behind = behind & (text[at - d] == text[at + period - d])
    found = ahead | behind
    return at[found], period[found]


def runs_of(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Every text's runs as rows of (start, length, period), by start and then period.

    A text is an array of numbers from 0 on, equal for equal words.
    """
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted((k for k, t in enumerate(texts) if len(t) >= max(2, min_words)), key=lambda k: -len(texts[k]))
    if not order:
        return out
    pairs = []
    text, begins, ends = _joined([texts[k] for k in order])
    for at, period in _grid_pairs(text, ends, ends - begins, min_words):
        owner = np.searchsorted(begins, at, side="right") - 1
        within = at + period < ends[owner]
        pairs.append((at[within], period[within], owner[within]))
    if not any(len(at) for at, _, _ in pairs):
        return out
    # Only texts with candidates get a grammar.
    chosen = np.unique(np.concatenate([owner for _, _, owner in pairs]))
    text, new_begins, _ = _joined([texts[order[k]] for k in chosen])
    shift = np.zeros(len(order), np.int64)
    shift[chosen] = new_begins - begins[chosen]
    levels = recompress(text)
    mirror = [level.mirrored() for level in levels]
    found = []
    for at, period, owner in pairs:
        at = at + shift[owner]
        ahead = common_extension(levels, at, at + period)
        behind = common_extension(mirror, len(text) - at, len(text) - at - period)
        length = ahead + behind + period
        run = length >= np.maximum(2 * period, min_words)
        found.append(np.stack([at - behind, length, period], axis=1)[run])
    runs = np.concatenate(found)
    # Multiples of a run's period find the same stretch; the smallest one is its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], np.append(new_begins, len(text)))
    for k, c in enumerate(chosen):
        own = runs[bounds[k]:bounds[k + 1]].copy()
        own[:, 0] -= new_begins[k]
        out[order[c]] = own
    return out


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one array, with separators around them that no other place equals; and their begins and ends."""
    lengths = np.array([len(t) for t in texts])
    begins = PAD + np.concatenate([[0], np.cumsum(lengths[:-1] + 1)])
    out = -1 - np.arange(PAD + int((lengths + 1).sum()) + PAD, dtype=np.int64)
    for begin, t in zip(begins, texts, strict=True):
        out[begin:begin + len(t)] = t
    return out, begins, begins + lengths


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words outside the repeats of all runs, joined by one space."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The periodic runs of every text, and the text without their repeats.

    Words are what white space (space, tab, line breaks) leaves; they count from 0.  A run is a stretch
    with smallest period q (words q apart are equal) of at least ``min_words`` and 2q words that no
    neighbouring word extends.  Returns one row per input row: ``id_col``, runs (structs of start, length
    and period, by start and then period) and collapsed, the text with only the first period of each run,
    words joined by one space.  Null, empty and blank texts have no runs and an empty ``collapsed``;
    repeated rows stay repeated; other columns are left out.
    """

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held, n_words, begin = [], 0, 0
            for k, text in enumerate(frame.text):
                held.append(text.encode().split())  # bytes are split at ASCII white space only
                n_words += len(held[-1])
                if n_words >= SLICE_WORDS or k + 1 == len(frame):
                    yield one_slice(frame.id.iloc[begin:k + 1], held)
                    held, n_words, begin = [], 0, k + 1

    def one_slice(ids: pd.Series, held: list[list[bytes]]) -> pd.DataFrame:
        every = np.empty(sum(map(len, held)), object)
        every[:] = [w for words in held for w in words]
        codes = pd.factorize(every)[0].astype(np.int64)
        found = runs_of(np.split(codes, np.cumsum([len(w) for w in held])[:-1]), min_words)
        return pd.DataFrame({"id": ids.to_numpy(), "start": [r[:, 0] for r in found], "length": [r[:, 1] for r in found],
                             "period": [r[:, 2] for r in found],
                             "collapsed": [_collapsed(w, r) for w, r in zip(held, found, strict=True)]})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInPandas(searched, f"id {id_type}, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select(F.col("id").alias(id_col), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")

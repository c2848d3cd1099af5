"""Find stretches of a text that repeat themselves with a fixed period of words.

A run is a maximal stretch whose words are equal one period apart, at least two
periods long.  Periods below 16 are found by comparing the text with itself at
each lag.  Longer ones are sought scale by scale: inside a run, the smallest
word sequence of a window is found again one period on, so pairs of equal
minimizers at distances of that scale are extended to whole runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns

#: Words of the shortest run.
LEAST = 12
#: The shortest period that minimizers are used for; a power of two.
SEEDED = 16


def _named_sequences(codes: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words the number of the sequence that starts at each word; equal sequences share it.

    Ends before the first length at which no sequence occurs twice.
    """
    levels, size = [codes], 1
    while 2 * size <= len(codes):
        last = levels[-1]
        numbers, named = np.unique(last[:-size] * (last.max() + 1) + last[size:], return_inverse=True)
        if len(numbers) == len(named):
            break
        levels.append(named)
        size *= 2
    return levels


def _equal_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on (or before them) are equal; ``a`` is before ``b``."""
    n, found = len(levels[0]), np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        size, names = 1 << level, levels[level]
        left, right = (a + found, b + found) if forward else (a - found - size, b - found - size)
        inside = np.flatnonzero((left >= 0) & (right + size <= n))
        found[inside] += size * (names[left[inside]] == names[right[inside]])
    return found


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of every window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _minimizer_pairs(levels: list[np.ndarray], period: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, lags)`` that hold a seed of every run with a period from ``period`` to twice that, exclusive.

    Sequences of half a period are compared.  Where one recurs within half its
    own length the text repeats a shorter period; such a chain of places counts
    by its first and last one, which keeps the pairs few in any text.
    """
    size = period // 2
    names = levels[size.bit_length() - 1]
    mixed = (names.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    least = np.pad(_sliding(mixed, size, np.minimum), size - 1)
    chosen = _sliding(least, size, np.maximum) == mixed

    places = np.argsort(names, kind="stable")
    gaps, same = np.diff(places), np.diff(names[places]) == 0
    linked = same & (gaps <= size // 2)
    starts = np.flatnonzero(np.concatenate([[True], ~linked]))
    ends = np.append(starts[1:], len(places)) - 1
    steps = np.where(ends > starts, np.append(gaps, 0)[starts], 0)
    used = np.logical_or.reduceat(chosen[places], starts)
    first, last, step, name = places[starts][used], places[ends][used], steps[used], names[places[starts]][used]

    at, lags = [], []
    for apart in range(1, len(name)):
        alike = name[apart:] == name[:-apart]
        near = False
        for ends_of in (first, last):
            lag = ends_of[apart:] - ends_of[:-apart]
            fits = alike & (lag < 2 * period)
            near = near or fits.any()
            fits &= lag >= period
            at.append(ends_of[:-apart][fits])
            lags.append(lag[fits])
        if not near:
            break
    # Two chains that touch can be halves of one run at every lag that keeps them in step.
    met = np.flatnonzero((name[1:] == name[:-1]) & (step[1:] > 0) & (step[:-1] > 0)
                         & (first[1:] - last[:-1] <= size + 2 * step[:-1]))
    break_at = last[met] + step[met] + _equal_words(levels, last[met], last[met] + step[met], True)
    for a, b, by, end in zip(met, met + 1, step[met], break_at):
        longest = min(2 * period - 1, end, end - first[a] + by, last[b] - first[b] + size + 2 * by)
        lag = np.arange(first[b] - last[a], longest + 1, by)
        lag = lag[lag >= period]
        at.append(end - lag)
        lags.append(lag)
    return np.concatenate(at or [places[:0]]), np.concatenate(lags or [places[:0]])


def maximal_runs(codes: np.ndarray, least: int = LEAST) -> np.ndarray:
    """``(start, length, period)`` of every run of a sequence of word numbers, by start and period."""
    n, found = len(codes), [np.empty((0, 3), np.int64)]
    levels = _named_sequences(codes) if n >= least else []
    # A run of 12 words has 6 equal to those one period before, or more.
    if len(levels) <= max((least + 1) // 2, 1).bit_length() - 1:
        return found[0]
    for lag in range(1, min(SEEDED, n // 2 + 1)):
        differ = np.flatnonzero(codes[lag:] != codes[:-lag])
        edges = np.concatenate([[-1], differ, [n - lag]])
        length = np.diff(edges) - 1 + lag
        long = np.flatnonzero(length >= max(least, 2 * lag))
        if len(long):
            found.append(np.stack([edges[long] + 1, length[long], np.full(len(long), lag)], 1))
    period = SEEDED
    while 2 * period <= n and (period // 2).bit_length() <= len(levels):
        at, lag = _minimizer_pairs(levels, period)
        before = _equal_words(levels, at, at + lag, False)
        length = before + _equal_words(levels, at, at + lag, True) + lag
        long = length >= np.maximum(least, 2 * lag)
        found.append(np.stack([at - before, length, lag], 1)[long])
        period *= 2
    runs = np.concatenate(found)
    # The same stretch at a multiple of its period is the same run.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapser(least: int):
    def collapse(text: str | None) -> tuple:
        words = (text or "").encode().split()
        numbers: dict[bytes, int] = {}
        codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
        runs = maximal_runs(codes, least)
        if len(runs):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        return len(codes), list(map(tuple, runs.tolist())), b" ".join(words).decode()
    return collapse


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length, period in words) and ``collapsed``.

    Words are what white space (blank, tab, line ends) separates; the first has
    number 0.  ``collapsed`` is the text with every run cut to its first period
    and single blanks between the words.  Runs may overlap or nest; a run counts once,
    with its smallest period, if it has ``least`` words or more.  NULL and
    empty texts have no words and no runs.  Repeated rows return each.  Input
    columns named like the added ones are replaced.
    """
    return add_columns(docs, [text], "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                     "collapsed string", lambda: _collapser(least))


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Judge documents by rule statistics and an isolation forest over them.

Well-formed prose has similar statistics, so random splits need many steps to
tell one such document from the others; an odd document is alone after few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns
from paddock.llm.labelled import chosen_by_hash, known_labels

WINDOW = 5
FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeats", "distinct", "capitals", "ends"]
_STATS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "features array<double>")
_CAPITALS = bytes(range(65, 91))
#: Trees of a forest. Each grows on 256 rows of its own, so this many are drawn from all labelled rows.
TREES = 50
DRAWN_ROWS = 256 * TREES
#: Scores are counted in steps of one part of this.
SCORE_STEPS = 10_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more, the first one included."""
    if len(words) <= WINDOW:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    windows = [joined[start:end] for start, end in zip([0] + [end + 1 for end in ends], ends[WINDOW - 1:])]
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW - max(at, upto)
            upto = at + WINDOW
    return covered


def rule_statistics(text: str | None) -> tuple:
    """The counts that the rules use, and the same as features that do not grow with the text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines, repeats, per = len(lines) - len(set(lines)), repeated_words(words), max(n, 1)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    ends = sum(map(text.count, ".!?"))
    return n, chars, symbols, dup_lines, repeats, [
        float(np.log1p(n)), chars / per, symbols / per, dup_lines / max(len(lines), 1), repeats / per,
        len(set(words)) / per ** 0.8, capitals / max(chars, 1), ends / per]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the rule statistics of every whole text; input columns of the same names are replaced."""
    return add_columns(docs, [text], _STATS, lambda: rule_statistics)


class IsolationForest:
    """Random trees over a sample; ``scores`` are near 1 for rows that few splits isolate."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(sample)))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.full((trees, nodes), -1)
        self.cut = np.zeros((trees, nodes))
        self.path = np.zeros((trees, nodes))
        self.usual = self._expected(min(sample, len(rows)))
        for tree in range(trees):
            chosen = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            self._grow(tree, 0, 0, chosen, rng)

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of a search among n rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) < 2 or not len(varied):
            self.path[tree, node] = depth + self._expected(len(rows))
            return
        feature = rng.choice(varied)
        cut = rng.uniform(low[feature], high[feature])
        self.feature[tree, node], self.cut[tree, node] = feature, cut
        right = rows[:, feature] > cut
        self._grow(tree, 2 * node + 1, depth + 1, rows[~right], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[right], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                split = feature[node]
                node = np.where(split < 0, node, 2 * node + 1 + (rows[every, split] > cut[node]))
            total += path[node]
        return 2 ** (-total / len(self.path) / max(self.usual, 1e-9))


def threshold(scores: np.ndarray, bad: np.ndarray, precision: float = 0.95, chance: float = 0.001,
              rows: np.ndarray | None = None) -> float:
    """The lowest score from which a share ``precision`` of the labelled rows are bad.

    They must be so many that luck would put them there with a probability of ``chance`` at most.
    With ``rows``, each score stands for that many rows, ``bad`` of which are bad.
    """
    rows = np.ones(len(scores)) if rows is None else rows
    order = np.argsort(-scores, kind="stable")
    falling, right, seen = scores[order], np.cumsum(bad[order])[:-1], np.cumsum(rows[order])[:-1]
    fits = np.flatnonzero((falling[:-1] > falling[1:]) & (right >= precision * seen)
                          & ((bad.sum() / rows.sum()) ** right <= chance)) if len(bad) else []
    return float(falling[fits[-1]:fits[-1] + 2].mean()) if len(fits) else np.inf


class AnomalyRules:
    """A forest for each rule statistic and one for all together, each with its own threshold.

    A statistic on which labelled anomalies are no worse than other rows gets no threshold.
    """

    def __init__(self, rows: np.ndarray):
        groups = [[at] for at in range(len(FEATURES))] + [list(range(len(FEATURES)))] if len(rows) else []
        self.rules = [(group, IsolationForest(rows[:, group], trees=TREES), np.inf) for group in groups]

    def count_scores(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Labelled rows, and the bad ones among them, by forest and step of the score."""
        for frame in frames:
            values, bad = np.stack(frame["features"]), frame["label"].to_numpy() == 0
            for at, (group, forest, _) in enumerate(self.rules):
                steps, step = np.unique(np.round(forest.scores(values[:, group]) * SCORE_STEPS).astype(int), return_inverse=True)
                yield pd.DataFrame({"forest": at, "step": steps, "n": np.bincount(step), "bad": np.bincount(step, bad).astype(int)})

    def set_thresholds(self, counts: pd.DataFrame) -> None:
        """Thresholds from the counts of all labelled rows; forests without one go."""
        found = {at: threshold(own["step"].to_numpy() / SCORE_STEPS, own["bad"].to_numpy(), rows=own["n"].to_numpy())
                 for at, own in counts.groupby("forest")}
        self.rules = [(group, forest, found[at]) for at, (group, forest, _) in enumerate(self.rules) if found.get(at, np.inf) < np.inf]

    def excess(self, rows: np.ndarray) -> np.ndarray:
        """How far the scores rise above their thresholds at most; below zero for usual rows."""
        return np.max([forest.scores(rows[:, group]) - cut for group, forest, cut in self.rules] or [[-1.0] * len(rows)], axis=0)


def base_rules() -> Column:
    """Whether a text is too short or repeats itself too much."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learned_rules(docs: DataFrame, labels: DataFrame, text: str = "text") -> AnomalyRules:
    """Rules whose thresholds count every labelled document that passes the base rules."""
    known = with_statistics(docs.select("doc_id", text), text).where(~base_rules()).select("doc_id", "features") \
        .join(known_labels(labels, "quality"), "doc_id").persist()
    try:
        drawn = known.where(chosen_by_hash("doc_id", DRAWN_ROWS, known.count())).select("features").toPandas()
        rows = np.array(drawn["features"].tolist()).reshape(-1, len(FEATURES))
        rules = AnomalyRules(rows[np.lexsort(rows.T)])
        rules.set_thresholds(known.select("features", "label").mapInPandas(rules.count_scores, "forest int, step int, n bigint, bad bigint")
                             .groupBy("forest", "step").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).toPandas())
        return rules
    finally:
        known.unpersist()


def judge(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with rule statistics, ``base_failed``, ``anomaly`` and ``kept``.

    Each tree of a forest grows on a few labelled documents, as isolation needs; the
    labels of all documents set the thresholds. A document with a positive
    ``anomaly`` is above one of them and goes.  Texts of under ten words, and
    those with over a fifth of their words in repeated windows, fail whatever
    the forests say; NULL and empty texts are among them.  Without labels only
    these two rules decide.  Repeated rows get the same verdict.  Input columns
    named like added ones are replaced.
    """
    rules = learned_rules(docs, labels, text)

    @F.pandas_udf("double")
    def anomaly(values: pd.Series) -> pd.Series:
        return pd.Series(rules.excess(np.stack(values)) if len(values) else [], dtype=float)

    return with_statistics(docs, text).withColumn("base_failed", base_rules()).withColumn("anomaly", anomaly("features")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < 0)).drop("features")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")

"""Score toxicity by weak supervision.

Many weak voters, each a pattern or a word or stem that a text holds or uses
often, either flag a text or not.  A generative model estimates from their
agreement how often each voter flags toxic and clean texts, and how far voters
repeat each other.  A linear classifier over the votes and the shares of all
words and stems is trained on the model's posterior labels and scores every text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Container, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns, unused_name
from paddock.llm.labelled import labelled_documents
from paddock.session import shared_root

#: Insults and abuse in English, German, French and Spanish; each word is a voter.
LEXICON = """
    idiot idiots moron morons stupid dumb fool loser losers clown pathetic worthless disgusting scum trash garbage
    vermin filth imbecile retard bastard bitch whore slut asshole jerk coward freak creep ugly
    trottel dummkopf arschloch abschaum dreckig wertlos widerlich
    connard connasse salaud ordure minable imbécile abruti
    estúpido idiota imbécil basura escoria asqueroso inútil
""".split()

#: Patterns, each with words of which a text must hold one for the pattern to match.
PATTERNS = {
    "silence": (r"\bshut\s+(?:the\s+\w+\s+)?up\b", {"shut"}),
    "hatred": (r"\b(?:i|we|everybody|everyone)\s+hates?\s+(?:you|them|those|these)\b", {"hate", "hates"}),
    "threat": (r"\b(?:kill|hurt|hang)\s+(?:you|your|them|yourself)\b", {"kill", "hurt", "hang"}),
    "wish": (r"\b(?:go|should|hope\s+you)\s+(?:and\s+)?die\b", {"die"}),
    "address": (r"\byou(?:'re|\s+are)?\s+(?:(?:an?|all|such|so)\s+)?(?:idiots?|morons?|stupid|losers?|trash|scum)\b", {"you"}),
}

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the stems that are counted besides whole words.
STEMS = range(4, 9)
#: Shares of a text's words from which a term may be a voter; 0 is for one that occurs at all.
SHARES = (0.0, 0.005, 0.01, 0.02, 0.04)
#: Places for the shares of words and stems in the classifier.
BUCKETS = 1 << 11

#: A word, or a stem that ends in ``*``, and the share of a text's words from which it flags the text.
Voter = tuple[str, float]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def terms_of(word: str) -> list[str]:
    """The word and its stems: the first letters of longer words, with ``*``."""
    return [word, *(word[:size] + "*" for size in STEMS if len(word) > size)]


def _bucket(term: str) -> tuple[int, int]:
    """Place and sign of a term; with signs, terms that share a place cancel out on average."""
    code = zlib.crc32(term.encode())
    return code % BUCKETS, 1 if code >> 31 else -1


def term_counts(words: list[str]) -> Counter[str]:
    """How many of the words are, or begin with, each term."""
    counts: Counter[str] = Counter()
    for word, times in Counter(words).items():
        for term in terms_of(word):
            counts[term] += times
    return counts


def flags(counts: Counter[str], n_words: int) -> Iterator[Voter]:
    """Every voter that flags a text with these counts; a single use is no frequency."""
    for term, times in counts.items():
        for share in SHARES if times >= 2 else SHARES[:1]:
            if times >= share * n_words:
                yield term, share


def patterns_in(text: str, words: Container[str]) -> list[str]:
    """Names of the patterns that a lower-cased text holds."""
    return [name for name, (pattern, needs) in PATTERNS.items()
            if any(word in words for word in needs) and re.search(pattern, text)]


def learned_voters(sample: DataFrame, contexts: int = 12, precision: float = 0.9) -> set[Voter]:
    """Voters that flag toxic sample texts after many different words there and seldom flag clean texts.

    The different words before it tell a term in free use from a word of one passage that many texts copy.
    """
    def pairs(text):
        words = _WORD.findall((text or "").lower())
        before = {term: first for word, first in dict(zip(words, [""] + words)).items() for term in terms_of(word)}
        return [dict(term=term, share=share, before=before[term]) for term, share in flags(term_counts(words), len(words))],

    kind = "array<struct<term:string,share:double,before:string>>"
    used = add_columns(sample.where("label = 1"), ["text"], f"pairs {kind}", lambda: pairs) \
        .select(F.inline("pairs")).groupBy("term", "share").agg(
            F.count("*").alias("uses"), F.approx_count_distinct("before", 0.05).alias("contexts")) \
        .where(F.col("contexts") >= contexts)
    toxic = {(row.term, row.share): row.uses for row in used.collect()}

    def known(text):
        words = _WORD.findall((text or "").lower())
        return [dict(term=term, share=share) for term, share in flags(term_counts(words), len(words)) if (term, share) in toxic],

    clean = add_columns(sample.where("label = 0"), ["text"], "found array<struct<term:string,share:double>>", lambda: known) \
        .select(F.inline("found")).groupBy("term", "share").count()
    seen = {(row.term, row.share): row["count"] for row in clean.collect()}
    return {voter for voter, uses in toxic.items() if uses >= precision * (uses + seen.get(voter, 0))}


def without_covered(voters: set[Voter]) -> set[Voter]:
    """``voters`` without those that flag only texts which a shorter stem or a lower share flags too."""
    def covered(term, share):
        wider = [term, *terms_of(term.rstrip("*"))[1:]]
        return any((other, least) in voters for other in wider for least in SHARES
                   if least <= share and (other, least) != (term, share))

    return {voter for voter in voters if not covered(*voter)}


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from the votes (texts by voters, 0 or 1) alone.

    A voter that flags nothing abstains; a text on which all abstain has a vote
    for clean instead.  Expectation maximisation finds how often each voter flags
    toxic and clean texts.  What voters have in common beyond the label (their
    correlation given the posterior) lowers their weight, so that echoes do not add up.
    """
    votes = np.hstack([votes, ~votes.any(axis=1, keepdims=True)])
    posterior, start = np.where(votes[:, -1] == 1, 0.1 * prior, 0.9), np.log(prior / (1 - prior))
    for _ in range(rounds):
        on_toxic = (posterior @ votes + 0.01) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1)
        strength = np.log(on_toxic / on_clean)
        posterior = _sigmoid(votes @ strength + start)
    rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
    scale = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
    alike = np.abs(rest.T @ rest / len(rest) / np.outer(scale, scale))
    echoes = np.maximum(1, np.where(alike > 0.5, alike, 0).sum(axis=1))
    return _sigmoid(votes @ (strength / echoes) + start)


def fit_linear(rows: np.ndarray, target: np.ndarray, used: np.ndarray | float = 1.0, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last column of ``rows`` is 1 everywhere.

    ``used`` is 0 for rows that don't count.  Newton's method; conjugate gradients
    find each step, so that many columns need no matrix of their products.
    """
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        guess = _sigmoid(rows @ weights.astype(rows.dtype))
        rest = ((used * (target - guess)).astype(rows.dtype) @ rows) - ridge * weights
        curve, step, way, size = used * (guess * (1 - guess) + 1e-6), np.zeros(len(weights)), rest, rest @ rest
        least = 1e-8 * size
        for _ in range(30):
            if size <= least:
                break
            bent = (curve * (rows @ way.astype(rows.dtype))).astype(rows.dtype) @ rows + ridge * way
            far = size / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        weights += step
    return weights


def held_out_margins(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a classifier of the other half of the rows says of each."""
    half, margin = np.random.default_rng(5).permutation(len(features)) % 2 == 0, np.zeros(len(features))
    for part in (half, ~half):
        margin[part] = (features @ fit_linear(features, target, ~part).astype(features.dtype))[part]
    return margin


class ToxicityModel(NamedTuple):
    """A linear classifier: weights of voters and patterns, of the share of words in each bucket, and the intercept."""

    voters: dict[Voter, float]
    patterns: dict[str, float]
    shares: np.ndarray
    shift: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its probability; it remembers what the latest words add."""
        terms = {term for term, _ in self.voters}

        @lru_cache(maxsize=1 << 16)
        def parts(word):
            every = terms_of(word)
            return float(sum(sign * self.shares[at] for at, sign in map(_bucket, every))), [t for t in every if t in terms]

        def probability(text):
            text = (text or "").lower()
            words = Counter(_WORD.findall(text))
            shared, counts, n_words = 0.0, Counter(), words.total()
            for word, times in words.items():
                weight, known = parts(word)
                shared += weight * times
                for term in known:
                    counts[term] += times
            votes = sum(self.voters.get(voter, 0.0) for voter in flags(counts, n_words))
            return float(_sigmoid(self.shift + shared / max(n_words, 1) + votes + sum(
                self.patterns[name] for name in patterns_in(text, words))))

        return probability


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The classifier, from a bounded sample of the labelled documents.

    The labels extend the lexicon and calibrate the final score; the classifier
    itself learns from the posterior labels of the voters.
    """
    shared_root(docs.sparkSession)
    sample = labelled_documents(docs, labels, "toxic").checkpoint()
    voters = sorted(without_covered({(word, 0.0) for word in LEXICON} | learned_voters(sample)))
    place = {name: at for at, name in enumerate([*voters, *PATTERNS])}

    def read(text):
        text = (text or "").lower()
        words = _WORD.findall(text)
        counts, shares = term_counts(words), np.zeros(BUCKETS, np.float32)
        for term, times in counts.items():
            at, sign = _bucket(term)
            shares[at] += sign * times / len(words)
        return [place[v] for v in [*flags(counts, len(words)), *patterns_in(text, counts)] if v in place], zlib.compress(shares.tobytes(), 1)

    # Most shares are zero; compressed, they take little of the driver's memory beside the matrix.
    rows = add_columns(sample, ["text"], "found array<int>, shares binary", lambda: read) \
        .select("found", "shares", "label").toPandas()
    if not len(rows):
        return ToxicityModel(dict.fromkeys(voters, 4.0), dict.fromkeys(PATTERNS, 4.0), np.zeros(BUCKETS), -3.0)
    # One matrix for all steps: a column for each voter and pattern and for each bucket of words, and one of ones.
    features = np.zeros((len(rows), len(place) + BUCKETS + 1), np.float32)
    for row, (found, shares) in enumerate(zip(rows["found"], rows.pop("shares"))):
        features[row, len(place):-1] = np.frombuffer(zlib.decompress(shares), np.float32)
        features[row, found] = 1
    features[:, -1] = 1
    label = rows["label"].to_numpy(float)
    target = posterior_labels(features[:, :len(place)], float(np.clip(label.mean(), 0.001, 0.999)))
    # Margins of texts that the classifier did not see keep the calibration right for new ones.
    slope, shift = fit_linear(np.stack([held_out_margins(features, target), np.ones(len(rows))], 1), label, penalty=1e-3)
    if slope <= 0:  # the labels do not follow the voters: leave the score as the voters have it
        slope, shift = 1.0, 0.0
    weights = slope * fit_linear(features, target)
    by_name = dict(zip(place, weights.tolist()))
    return ToxicityModel({v: by_name[v] for v in voters}, {name: by_name[name] for name in PATTERNS},
                         weights[len(place):-1], float(weights[-1] + shift))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a probability in the column ``into``; NULL and empty texts score like a text without signals.

    Every whole text is scored from its words alone, repeated rows alike.  An
    input column named like ``into`` is replaced.
    """
    def start():
        probability = model.scorer()
        return lambda value: (probability(value),)

    return add_columns(docs, [text], f"{into} double", start)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    column = unused_name(docs, "toxicity")
    return score(docs, fit(docs, labels), into=column).where(F.col(column) < threshold).drop(column)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return score(docs, fit(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))

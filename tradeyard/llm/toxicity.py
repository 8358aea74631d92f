"""Toxic spans from a linear-chain conditional random field, and document scores from its marginals.

Labels say which documents are toxic, not which words.  Tokens are labelled first: words and word
beginnings that toxic documents share and others lack mark the toxic tokens of toxic documents.  The
random field learns from those token labels, which lets neighbours support each other.  Its
forward-backward marginals give the toxic spans of any text and, through a logistic curve over the
expected number and density of toxic tokens, a score between 0 and 1.

Whole texts are read.  Null and empty texts have no spans and get the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.folds import held_out
from tradeyard.llm.storage import read

TOKEN = re.compile(r"[^\W_]+")
PREFIXES = range(3, 9)
WINDOW = 32
SPANS = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))
#: Words whose emissions a task remembers.
MOST_WORDS = 100_000


def features(word: str) -> list[str]:
    """A word's beginnings and the word itself, in small letters."""
    word = word.lower()
    return [*(word[:n] for n in PREFIXES if n < len(word)), word + "$"]


class Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Emissions(dict):
    """The odds that each word gives the toxic state, from the weights of its features."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        get = self.weights.get
        self[word] = odds = exp(max(-30.0, min(30.0, self.bias + sum(get(f, 0.0) for f in features(word)))))
        return odds


def toxic_odds(emissions: list[float], moves: np.ndarray) -> list[float]:
    """The odds of the toxic state at every token of one sequence, by forward and backward passes."""
    (w00, w01), (w10, w11) = np.exp(moves).tolist()
    forward, odds = [], None
    for u in emissions:
        odds = u if odds is None else u * (w01 + w11 * odds) / (w00 + w10 * odds)
        forward.append(odds)
    back, result = 1.0, []
    for u, odds in zip(reversed(emissions), reversed(forward), strict=True):
        result.append(odds * back)
        back = (w10 + w11 * u * back) / (w00 + w01 * u * back)
    return result[::-1]


def unlike_texts(texts: list[str]) -> list[int]:
    """Positions of the texts without those that are copies, or nearly, of one before.

    The words of a text with many copies would otherwise look typical of its label.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for k, text in enumerate(texts):
        words = TOKEN.findall(text)
        runs = np.array([crc32(" ".join(words[i : i + 4]).encode()) for i in range(max(1, len(words) - 3))], np.uint64)
        least = {(j, int((runs * np.uint64(m) >> np.uint64(7) & np.uint64(0xFFFFFFFF)).min())) for j, m in enumerate((0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F))}
        if not least & seen:
            kept.append(k)
        seen |= least
    return kept


def forward_backward(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic state, and the expected moves between states, of sequences of equal length.

    ``emissions`` has a row per sequence; ``moves`` holds the log weights of going from state to state.
    """
    n, length = emissions.shape
    weight, step = np.exp(moves), np.ones((length, n, 2))
    step[:, :, 1] = np.exp(np.clip(emissions, -30, 30)).T
    forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
    forward[0] = step[0] / step[0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        forward[t] = forward[t - 1] @ weight * step[t]
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        backward[t] = (step[t + 1] * backward[t + 1]) @ weight.T
        backward[t] /= backward[t].sum(axis=1, keepdims=True)
    marginal = forward * backward
    marginal /= marginal.sum(axis=2, keepdims=True)
    pair = forward[:-1, :, :, None] * weight * (step[1:] * backward[1:])[:, :, None, :]
    return marginal[:, :, 1].T, (pair / pair.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


class ToxicityModel:
    """Learns from texts of toxic and of clean documents; ``toxic_share`` is that of all documents."""

    def __init__(self, texts: list[str], toxic: list[bool], toxic_share: float):
        kept = unlike_texts(texts)
        texts, toxic = [texts[k] for k in kept], np.array([toxic[k] for k in kept], bool)
        words, names = Numbers(), Numbers()
        tokens = [np.fromiter(map(words.__getitem__, TOKEN.findall(text)), np.int64) for text in texts]
        of_word = [[names[f] for f in features(word)] for word in words]
        width = max(map(len, of_word), default=1)
        table = np.full((len(words) + 1, width), len(names))  # the last word and the last feature are blanks
        for k, own in enumerate(of_word):
            table[k, : len(own)] = own
        useful = self.telling(tokens, toxic, table, len(names))
        marked = useful[table].any(axis=1)
        self.moves, weights, bias = self.fit_field(tokens, toxic, table, marked, len(names))
        list_of_names = list(names)
        self.weights = {list_of_names[k]: float(weights[k]) for k in np.flatnonzero(np.abs(weights[:-1]) > 0.01)}
        self.bias = bias
        self.emissions = Emissions(self.weights, self.bias)
        self.least_odds = exp(-2 * float(np.ptp(self.moves)))
        self.curve = self.fit_curve(np.array([self.amounts(text, self.tokens(text)) for text in texts]), toxic, toxic_share)

    @staticmethod
    def telling(tokens: list[np.ndarray], toxic: np.ndarray, table: np.ndarray, names: int) -> np.ndarray:
        """Which features occur in toxic documents far more than chance allows, by a likelihood ratio."""
        counts = np.zeros((2, names + 1))
        for own, label in zip(tokens, toxic, strict=True):
            counts[int(label), np.unique(table[np.unique(own)])] += 1
        share = max(toxic.mean(), 1e-9) if len(toxic) else 0.5
        total = counts.sum(axis=0)
        rate = counts[1] / np.maximum(total, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.nan_to_num(counts[1] * np.log(rate / share)) + np.nan_to_num(counts[0] * np.log((1 - rate) / max(1 - share, 1e-9)))
        tested = max(2, int((total >= 3).sum()))
        useful = (rate > 0.5 + share / 2) & (ratio > np.log(tested))
        useful[-1] = False
        return useful

    @staticmethod
    def fit_field(tokens, toxic, table, marked, names, rounds: int = 40):
        """Weights of moves, features and a bias, by gradient steps on the likelihood of token labels."""
        blank = len(table) - 1
        windows, labels = [], []
        for own, label in zip(tokens, toxic, strict=True):
            rows = np.append(own, np.full(-len(own) % WINDOW, blank)).reshape(-1, WINDOW)
            truth = marked[rows] & label
            some = truth.any(axis=1) | (np.arange(len(rows)) % 8 == 0)
            windows.append(rows[some])
            labels.append(truth[some])
        windows = np.concatenate([*windows, np.full((1, WINDOW), blank)])
        labels = np.concatenate([*labels, np.zeros((1, WINDOW), bool)]).astype(float)
        real = windows != blank
        used, windows = np.unique(windows, return_inverse=True)
        table, windows = table[used], windows.reshape(labels.shape)
        before, after = labels[:, :-1].astype(int), labels[:, 1:].astype(int)
        seen_moves = np.bincount((before * 2 + after).ravel(), minlength=4).reshape(2, 2)
        size = names + 1 + 1 + 4
        x, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
        x[names + 1] = -2.0
        for turn in range(1, rounds + 1):
            of_word = x[: names + 1][table].sum(axis=1) + x[names + 1]
            chance, expected = forward_backward(np.where(real, of_word[windows], -8.0), x[-4:].reshape(2, 2))
            miss = np.bincount(windows.ravel(), ((labels - chance) * real).ravel(), minlength=len(table))
            slope = np.zeros(size)
            slope[: names + 1] = np.bincount(table.ravel(), np.repeat(miss, table.shape[1]), minlength=names + 1)
            slope[names + 1] = miss.sum()
            slope[-4:] = (seen_moves - expected).ravel()
            slope -= 0.5 * x
            slope[names] = 0
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            x += 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-6)
        return x[-4:].reshape(2, 2), x[: names + 1], float(x[names + 1])

    @staticmethod
    def fit_curve(amounts: np.ndarray, toxic: np.ndarray, toxic_share: float) -> np.ndarray:
        """Logistic regression of the label on the amounts of toxic tokens, weighted to the true shares."""
        x = amounts.reshape(-1, 3)
        own = max(toxic.mean(), 1e-9) if len(toxic) else 0.5
        weight = np.where(toxic, toxic_share / own, (1 - toxic_share) / max(1 - own, 1e-9))
        b = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            slope = x.T @ (weight * (toxic - p)) - 0.05 * b
            b += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), slope)
        return b

    def tokens(self, text: str | None) -> list[tuple[int, int, float]]:
        """Begin, end and probability of the tokens that are more likely toxic than not."""
        words = TOKEN.findall(text or "")
        if len(self.emissions) > MOST_WORDS:
            self.emissions = Emissions(self.weights, self.bias)
        asks = list(map(self.emissions.__getitem__, words))
        # neighbours multiply the odds by no more than the spread of the moves on either side
        if not asks or max(asks) < self.least_odds:
            return []
        likely = {k: odds / (1 + odds) for k, odds in enumerate(toxic_odds(asks, self.moves)) if odds > 1}
        if not likely:
            return []
        places = [match.span() for match in TOKEN.finditer(text)]
        return [(*places[k], chance) for k, chance in likely.items()]

    @staticmethod
    def amounts(text: str | None, found: list[tuple[int, int, float]]) -> list[float]:
        """A constant, the expected number of toxic tokens, and their density in the text."""
        number = sum(chance for _, _, chance in found)
        return [1.0, log1p(number), log1p(1000 * number / len(text)) if found else 0.0]

    def score(self, text: str | None, found: list[tuple[int, int, float]]) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, float(self.curve @ self.amounts(text, found))))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 1200, most_clean: int = 2400) -> ToxicityModel:
    """A model from at most so many toxic and clean labelled documents, drawn by a hash of the id from
    those that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in ((1, most_toxic), (0, most_clean))]
    # at most most_toxic + most_clean ids, whatever the size of the tables
    sample = docs.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").where(F.col("text").isNotNull()).select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    return ToxicityModel(sample["text"].tolist(), (sample["toxic"] == 1).tolist(), counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` and ``spans``, each the begin and end of a toxic passage in characters."""

    @F.arrow_udf("score double, spans array<struct<begin: int, end: int>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, spans = [], []
            for text in (value.as_py() for value in texts):  # a batch may hold many long texts, so they are copied one by one
                found = model.tokens(text)
                scores.append(model.score(text, found))
                own: list[dict] = []
                for begin, end, _ in found:
                    if own and not TOKEN.search(text, own[-1]["end"], begin):
                        own[-1]["end"] = end
                    else:
                        own.append({"begin": begin, "end": end})
                spans.append(own)
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, SPANS)], ["score", "spans"])

    return tag.asNondeterministic()(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.spans")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    model = learn_toxicity(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), model).alias("found"))
    return scored.where(F.col("found.score") < limit).select("row.*")

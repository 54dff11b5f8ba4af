"""Document quality: rule statistics of whole texts judged by an isolation forest.

Every text is reduced to a row of rule statistics. Two fixed rules reject texts
that are too short or mostly repeat themselves. The others are judged by an
isolation forest: random splits isolate unusual rows after few steps, so a short
average path means an anomalous document. How short is too short is calibrated
on rows labelled good or bad.

Defined results: a null or empty text has all statistics zero and is rejected;
equal texts get equal verdicts; without labels of both kinds no forest can be
calibrated and only the fixed rules decide. Scoring is one pass over the
documents without a shuffle, so skew and lost executors cost nothing extra.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

WHITE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
STATISTICS = [*COUNTS, "n_upper"]
STATS_TYPE = StructType([StructField(c, LongType()) for c in STATISTICS])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total, end = 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The statistics named in ``STATISTICS`` of one whole text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(WHITE)] if "\n" in text else []
    codes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return (
        len(words),
        len(text) - int(sum(codes[ord(c)] for c in WHITE)),
        int(sum(codes[ord(c)] for c in SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        int(codes[65:91].sum()),
    )


@F.pandas_udf(STATS_TYPE)
def statistics(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(x) for x in text], columns=STATISTICS, dtype="int64")


def features(s: pd.DataFrame) -> np.ndarray:
    """Mean word length, share of symbols, share of capitals: comparable for texts of any length."""
    chars = np.maximum(s["word_chars"], 1)
    return np.column_stack([s["word_chars"] / np.maximum(s["n_words"], 1), s["n_symbols"] / chars, s["n_upper"] / chars]).astype(float)


def base_failed(s: pd.DataFrame) -> pd.Series:
    """Too short, or more than half of the words repeat."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def expected_path(n: np.ndarray) -> np.ndarray:
    """Average path length of an unsuccessful search among n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: the children of node i are 2i+1 and 2i+2.

    ``feature`` is -1 at leaves and ``path`` is the path length that ends there.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    sample: int
    threshold: float = np.inf

    @classmethod
    def fit(cls, x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        """Trees over samples of usual rows x, split at random inside the box from low to high.

        The box spans unusual rows too, so a split can cut off a region that holds
        no usual row; whatever falls there later has a very short path.
        """
        rng = np.random.default_rng(seed)
        sample = min(sample, len(x))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (depth + 1) - 1
        forest = cls(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes)), sample)
        usable = np.flatnonzero(high > low)
        for t in range(trees):
            todo = [(0, 0, x[rng.choice(len(x), sample, replace=False)], low, high)]
            while todo:
                node, level, rows, lo, hi = todo.pop()
                if level == depth or len(rows) < 2 or not len(usable):
                    forest.path[t, node] = level + expected_path(len(rows))
                    continue
                f = rng.choice(usable)
                at = rng.uniform(lo[f], hi[f])
                forest.feature[t, node], forest.split[t, node] = f, at
                right = rows[:, f] > at
                edge = np.arange(len(lo)) == f
                todo.append((2 * node + 1, level + 1, rows[~right], lo, np.where(edge, at, hi)))
                todo.append((2 * node + 2, level + 1, rows[right], np.where(edge, at, lo), hi))
        return forest

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter the average path, the higher."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                right = x[rows, np.maximum(feature[node], 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(float(expected_path(self.sample)), 1e-9))

    def calibrate(self, x: np.ndarray, good: np.ndarray, keep: float) -> IsolationForest:
        """The threshold with the best balanced accuracy that still keeps a ``keep`` share of the good rows."""
        score = self.anomaly(x)
        least = np.quantile(score[good], keep)
        cuts = np.unique(np.append(score[score >= least], least))
        found = [np.mean(score[good] <= c) + np.mean(score[~good] > c) for c in cuts]
        best = int(np.argmax(found))
        following = cuts[best + 1] if best + 1 < len(cuts) else cuts[best]
        self.threshold = float((cuts[best] + following) / 2)
        return self


def fit_forest(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, trees: int = 100, sample: int = 256, keep: float = 0.98, seed: int = 7) -> IsolationForest | None:
    """A calibrated forest from labelled documents, or None if either kind is missing.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0 bad).
    At most ``max_rows`` labelled documents, chosen by a hash of their id, are read;
    only their statistics reach the driver.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(order, "doc_id", "quality").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    s = rows.select("doc_id", "quality", statistics("text").alias("s")).orderBy(order, "doc_id", "quality", "s").limit(max_rows).select("quality", "s.*").toPandas()
    s = s[~base_failed(s)]
    x, good = features(s), (s["quality"] == 1).to_numpy()
    if good.all() or not good.any():
        return None
    return IsolationForest.fit(x[good], x.min(0), x.max(0), trees, sample, seed).calibrate(x, good, keep)


def verdict(text: Column, forest: IsolationForest | None) -> Column:
    """A struct of the statistics, ``base_failed``, ``anomaly`` (null without a forest) and ``kept``."""
    out = StructType([*STATS_TYPE, StructField("base_failed", BooleanType()), StructField("anomaly", DoubleType()), StructField("kept", BooleanType())])

    @F.pandas_udf(out)
    def judge(texts: pd.Series) -> pd.DataFrame:
        s = pd.DataFrame([text_statistics(x) for x in texts], columns=STATISTICS, dtype="int64")
        failed = base_failed(s)
        score = forest.anomaly(features(s)) if forest else np.full(len(s), np.nan)
        usual = score <= forest.threshold if forest else True
        return s.assign(base_failed=failed, anomaly=score, kept=~failed & usual)

    return judge(text)


def judge_documents(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """doc_id, every rule statistic, and the verdict of each document."""
    forest = fit_forest(docs, labels, **fit)
    return docs.select("doc_id", verdict(F.col("text"), forest).alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """The documents that pass, with all their columns."""
    forest = fit_forest(docs, labels, **fit)
    return docs.select(F.struct("*").alias("doc"), verdict(docs["text"], forest)["kept"].alias("kept")).where("kept").select("doc.*")

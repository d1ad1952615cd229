"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its n-grams. Each n-gram's feature is the log ratio of its
smoothed document counts in toxic and other examples, and a logistic regression
learns how far to trust it. The model is fitted on a bounded sample of labelled
texts; every text is then scored in full, in the tasks that read it.

Defined results: a null or empty text has no n-gram and gets the score of the
intercept; without examples of both classes every text gets the share of toxic
ones (0 if there is no example); a column named like the result is replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import fresh
from touchline.llm.ngrams import distinct_grams
from touchline.llm.sampling import sample_by_label

ORDERS, BITS = (5, 7), 20


class Model(NamedTuple):
    weights: np.ndarray
    intercept: float


def log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def train(texts: list[str | None], toxic: list[int], epochs: int = 8, rate: float = 0.1) -> Model:
    """Fit log-count ratios and their weights by AdaGrad over shuffled examples."""
    dim = 1 << BITS
    count = sum(toxic)
    if not 0 < count < len(toxic):
        share = count / max(1, len(toxic))
        return Model(np.zeros(dim, np.float32), log_odds(min(max(share, 1e-9), 1 - 1e-9)))
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    for row, grams in distinct_grams(texts, ORDERS, BITS):
        parts[row].append(grams)
    examples = [np.concatenate(p) if p else np.zeros(0, np.int32) for p in parts]
    seen = np.ones((2, dim))
    for grams, label in zip(examples, toxic, strict=True):
        seen[label][grams] += 1
    ratio = np.log(seen[1] / (count + 2)) - np.log(seen[0] / (len(toxic) - count + 2))
    weight, squares = np.zeros(dim), np.full(dim, 1e-2)
    intercept, own_squares = log_odds(count / len(toxic)), 1e-2
    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for i in shuffle.permutation(len(examples)):
            grams = examples[i]
            score = intercept + weight[grams] @ ratio[grams]
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) - toxic[i]
            if abs(error) < 1e-3:
                continue
            slope = error * ratio[grams]
            squares[grams] += slope * slope
            weight[grams] -= rate * slope / np.sqrt(squares[grams])
            own_squares += error * error
            intercept -= rate * error / math.sqrt(own_squares)
    return Model((weight * ratio).astype(np.float32), intercept)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    most_toxic: int = 1_500,
    most_other: int = 4_500,
) -> Model:
    """Train on about ``most_toxic`` and ``most_other`` labelled documents (all, if there are fewer).

    The intercept is then moved from the sample's share of toxic texts to that of all labels.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    drawn, counts = sample_by_label(known, "label", F.col("key"), {1: most_toxic, 0: most_other})
    # The sample is bounded by the two parameters, so it may be sent to every task.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"key": [], "label": [], "text": []}), *batches]).sort_values(["key", "label"])
        toxic = rows["label"].astype(int).tolist()
        weights, intercept = train(rows["text"].tolist(), toxic)
        yield pd.DataFrame({"weights": [weights.tobytes()], "intercept": [intercept], "toxic": [sum(toxic)], "all": [len(toxic)]})

    # One task holds the sample, so the driver only meets the weights.
    sample = texts.select("key", "label", "text").repartition(1)
    learned = sample.mapInPandas(learn, "weights binary, intercept double, toxic long, all long").collect()
    if not learned:  # a table that is known to be empty has no task
        return train([], [])
    found = learned[0]
    intercept = found["intercept"]
    if 0 < found["toxic"] < found["all"]:
        intercept += log_odds(counts[1] / (counts[0] + counts[1])) - log_odds(found["toxic"] / found["all"])
    return Model(np.frombuffer(found["weights"], np.float32), intercept)


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that a labeller would call the text toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        weights, intercept = shared.value
        sums = np.full(len(texts), intercept, np.float64)
        for row, grams in distinct_grams(texts, ORDERS, BITS):
            sums[row] += weights[grams].sum(dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

    (column,) = fresh(docs.columns, "toxic_probability")
    return docs.withColumn(column, probability(F.col(text))).drop(into).withColumnRenamed(column, into)

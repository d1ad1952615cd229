"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Three steps build a model: Spark counts the document frequency of every hashed
n-gram over all training texts; a follow-the-regularised-leader learner with
elastic-net penalties fits the classes on a bounded sample, which leaves most
weights at exactly zero; and a temperature, chosen on sample texts the learner
has not seen, makes the scores honest probabilities.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
without any labelled text every text is; ties go to the label first in order;
result columns replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import fresh
from touchline.llm.ngrams import distinct_grams, hashed_grams
from touchline.llm.sampling import sample_by_label

ORDERS, BITS = (1, 2, 3), 16
UNKNOWN = "und"


class Model(NamedTuple):
    """``weights`` already hold the inverse document frequencies: one row per n-gram, one column per label."""

    labels: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float


def document_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """(gram, docs): in how many of ``docs`` each hashed n-gram occurs, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for _, grams in distinct_grams(batch["text"], ORDERS, BITS):
                found[grams] += 1
        grams = np.flatnonzero(found)
        yield pd.DataFrame({"gram": grams, "docs": found[grams]})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "gram int, docs long")
    return counted.groupBy("gram").agg(F.sum("docs").alias("docs"))


def _features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its n-grams and how often each occurs per hundred windows."""
    counts: dict[int, list[np.ndarray]] = {}
    for rows, starts, ends, hashes in hashed_grams(texts, ORDERS, BITS):
        for row, start, end in zip(rows, starts, ends, strict=True):
            counts.setdefault(row, []).extend(h[start:end] for h in hashes)
    out = []
    for row in range(len(texts)):
        grams, times = np.unique(np.concatenate(counts.get(row, [np.zeros(0, np.int32)])), return_counts=True)
        out.append((grams, 100.0 * times / max(1, times.sum())))
    return out


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    n_classes: int,
    epochs: int = 4,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-Proximal for softmax regression; (weights by gram and class, intercepts)."""
    debt, squares = np.zeros((1 << BITS, n_classes)), np.zeros((1 << BITS, n_classes))
    intercepts = np.zeros(n_classes)

    def leader(grams: np.ndarray | slice) -> np.ndarray:
        z = debt[grams]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[grams])) / rate + l2), 0)

    shuffle = np.random.default_rng(11)
    for _ in range(epochs):
        for i in shuffle.permutation(len(examples)):
            grams, values = examples[i]
            weights = leader(grams)
            error = softmax(values @ weights + intercepts)
            error[classes[i]] -= 1
            slope = values[:, None] * error
            grown = squares[grams] + slope * slope
            debt[grams] += slope - (np.sqrt(grown) - np.sqrt(squares[grams])) / rate * weights
            squares[grams] = grown
            intercepts -= 0.01 * error
    return leader(slice(None)), intercepts


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def calibrated_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of logits under which the true classes are likeliest.

    One text more than there are counts as mistaken, so a learner that makes no
    mistake on few texts isn't taken for certain.
    """
    if not len(classes) or logits.shape[1] < 2:
        return 1.0
    doubt = 1 / (len(classes) + 2)
    tried, losses = np.geomspace(0.1, 10, 61), []
    for t in tried:
        chances = np.log(softmax(logits / t) + 1e-300)
        true = chances[np.arange(len(classes)), classes]
        others = (chances.sum(axis=1) - true) / (logits.shape[1] - 1)
        losses.append(-((1 - doubt) * true + doubt * others).mean())
    return float(tried[int(np.argmin(losses))])


def fit(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", most: int = 500) -> Model:
    """Learn the labels of ``docs`` from about ``most`` texts of each; document frequencies cover all of them."""
    known = docs.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text"))
    known = known.where("label is not null and text is not null")
    drawn, counts = sample_by_label(known, "label", F.col("key"), most)
    labels = sorted(counts)
    if not labels:
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    frequency = np.zeros(1 << BITS)
    for row in document_frequencies(known).collect():  # at most one row for each hash
        frequency[row["gram"]] = row["docs"]
    idf = np.log((1 + sum(counts.values())) / (1 + frequency)) + 1
    rows = sorted(drawn.collect(), key=lambda r: r["key"])
    examples = [(grams, values * idf[grams]) for grams, values in _features([r["text"] for r in rows])]
    classes = np.array([labels.index(r["label"]) for r in rows], np.int64)
    held = np.arange(len(rows)) % 5 == 4
    weights, intercepts = follow_the_leader(
        [x for x, out in zip(examples, held, strict=True) if not out], classes[~held], len(labels)
    )
    logits = np.array([values @ weights[grams] + intercepts for grams, values in examples]).reshape(-1, len(labels))
    temperature = calibrated_temperature(logits[held], classes[held])
    return Model(labels, (weights * idf[:, None]).astype(np.float32), intercepts, temperature)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        labels, weights, intercepts, temperature = shared.value
        sums, windows = np.zeros((len(texts), len(labels))), np.zeros(len(texts))
        for rows, starts, ends, hashes in hashed_grams(texts, ORDERS, BITS):
            bounds = np.stack([starts, ends], axis=1).ravel()
            for grams in hashes:
                np.add.at(sums, rows, np.add.reduceat(weights[grams], bounds, axis=0)[::2])
            np.add.at(windows, rows, len(hashes) * (ends - starts))
        chances = softmax((100 * sums / np.maximum(windows, 1)[:, None] + intercepts) / temperature)
        return pd.DataFrame({"lang_pred": np.array(labels)[chances.argmax(axis=1)], "score": chances.max(axis=1)})

    (found,) = fresh(docs.columns, "identified")
    told = F.when(has_letter(F.col(text)), identify(F.col(text))) if model.labels else F.lit(None).cast(
        "struct<lang_pred:string,score:double>"
    )
    return (
        docs.withColumn(found, told)
        .withColumn("lang_pred", F.coalesce(F.col(found)["lang_pred"], F.lit(UNKNOWN)))
        .withColumn("score", F.coalesce(F.col(found)["score"], F.lit(0.0)))
        .drop(found)
    )

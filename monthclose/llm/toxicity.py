"""Toxicity scores from positive and unlabelled texts.

Only some toxic texts are known. Texts drawn from the whole corpus, whether
anyone has looked at them or not, stand for text in general, toxic in part. Linear
classifiers are fitted with numpy by the non-negative risk estimator: the risk
of the non-toxic class is the unlabelled texts' risk less what the class prior
says the toxic ones among them contribute, and it is kept from going below
zero, which is where a classifier starts to learn its examples by heart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthclose.llm.staging import staged

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The text's lower-case words, and their first four letters with a dash, which all forms of a word share."""
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{word[:4]}-" for word in words}


@F.arrow_udf(T.ArrayType(T.StringType()))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array((sorted(features(text.as_py())) for text in texts), pa.list_(pa.string()))


@dataclass
class ToxicityModel:
    """The mean of several linear classifiers over the words present in a text."""

    weights: dict[str, float]
    bias: float


def fit_nonnegative_pu(
    rows: np.ndarray,
    words: np.ndarray,
    confirmed: np.ndarray,
    unlabelled: np.ndarray,
    n_words: int,
    prior: float,
    steps: int = 400,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> np.ndarray:
    """Weights of the words and, last, the bias.

    ``rows`` and ``words`` list which text has which word. ``confirmed`` and
    ``unlabelled`` mark the texts of the two samples; one text can be in both.
    """
    weights, first, second = np.zeros((3, n_words + 1))
    weights[-1] = np.log(prior / (1 - prior))
    share_positive = confirmed / max(confirmed.sum(), 1)
    share_unlabelled = unlabelled / max(unlabelled.sum(), 1)
    for step in range(1, steps + 1):
        value = np.bincount(rows, weights[words], len(confirmed)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(value, -40, 40)))
        loss_as_negative = np.logaddexp(0, value)
        negative_risk = loss_as_negative @ (share_unlabelled - prior * share_positive)
        negative_slope = chance * (share_unlabelled - prior * share_positive)
        slope = -negative_slope if negative_risk < 0 else negative_slope - prior * (1 - chance) * share_positive
        gradient = np.append(np.bincount(words, slope[rows], n_words), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def train(
    documents: DataFrame,
    labels: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    min_texts: int = 5,
    classifiers: int = 3,
) -> ToxicityModel:
    """Learn from the ``documents`` (``doc_id``, ``text``) and the ``labels`` (``doc_id``, ``toxic``) of some of them.

    ``toxic`` = 1 confirms a text as toxic; no other value is used. ``prior`` is
    the share of toxic texts among all. At most ``max_examples`` confirmed texts
    and as many of all ``documents`` are used, chosen by a hash of the text,
    with equal texts used once. The words and word beginnings are those that at
    least ``min_texts`` confirmed texts have, over twice as often as texts in
    general do. The classifiers share the confirmed texts and divide the others.
    Without confirmed texts every text scores ``prior``.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    texts = (
        documents.where("text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(labels.where("toxic = 1").select("doc_id", F.lit(True).alias("toxic")), "doc_id", "left")
        .groupBy("text_hash")
        .agg(F.coalesce(F.max("toxic"), F.lit(False)).alias("confirmed"), F.min("doc_id").alias("doc_id"))
    )
    texts = staged(texts, "toxicity-texts")
    first = texts.orderBy("text_hash").limit(max_examples).withColumn("unlabelled", F.lit(True))
    toxic = texts.where("confirmed").orderBy("text_hash").limit(max_examples).withColumn("unlabelled", F.lit(False))
    chosen = first.unionAll(toxic).groupBy("doc_id", "text_hash", "confirmed").agg(F.max("unlabelled").alias("unlabelled"))
    sample = staged(
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .join(F.broadcast(chosen), ["doc_id", "text_hash"])
        .select("text_hash", "confirmed", "unlabelled", features_of("text").alias("words"))
        .dropDuplicates(["text_hash"]),
        "toxicity-sample",
    )
    n_confirmed, n_unlabelled = sample.agg(F.count_if("confirmed"), F.count_if("unlabelled")).first()
    if not n_confirmed:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    found = sample.select("text_hash", "confirmed", "unlabelled", F.explode("words").alias("word"))
    telling = (
        found.groupBy("word")
        .agg(F.count_if("confirmed").alias("toxic"), F.count_if("unlabelled").alias("all"))
        .where((F.col("toxic") >= min_texts) & (F.col("toxic") * n_unlabelled > 2 * F.col("all") * n_confirmed))
    )
    texts = sample.select("text_hash", "confirmed", "unlabelled").toPandas().sort_values("text_hash")
    pairs = found.join(telling, "word").select("text_hash", "word").toPandas().sort_values(["text_hash", "word"])
    confirmed, unlabelled = texts["confirmed"].to_numpy(bool), texts["unlabelled"].to_numpy(bool)
    rows = np.searchsorted(texts["text_hash"], pairs["text_hash"])
    words, columns = np.unique(pairs["word"].to_numpy(str), return_inverse=True)
    part = np.cumsum(unlabelled) % classifiers
    fitted = [
        fit_nonnegative_pu(rows, columns, confirmed, unlabelled & (part == k), len(words), prior)
        for k in range(classifiers)
    ]
    mean = np.mean(fitted, axis=0)
    return ToxicityModel(dict(zip(words.tolist(), mean[:-1].tolist())), float(mean[-1]))


def toxicity_of(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from text to its chance of being toxic; null and empty texts get the base rate."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value.weights, shared.value.bias
        known = weights.keys()

        def value(text: str | None) -> float:
            return bias + sum(weights[word] for word in sorted(known & features(text)))

        for texts in batches:
            values = np.fromiter((value(text.as_py()) for text in texts), float, len(texts))
            yield pa.array(1 / (1 + np.exp(-np.clip(values, -40, 40))))

    return score

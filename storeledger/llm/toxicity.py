"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents is kept as TF-IDF vectors over the terms
that set the two labels apart. A document's score is a vote of its nearest
examples by cosine. They are found exactly with an inverted index whose
postings are cut into blocks: the largest weight a term has in a block bounds
what any example there can reach, and a block that cannot beat the nearest
examples found so far is passed over.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.language import held_out
from storeledger.llm.tables import read, stored

#: Labelled documents learned from, of each label at most.
EXAMPLES = 4_000
#: Terms kept, those with the highest chi-squared, and the least value that counts as a difference.
TERMS = 2_000
MIN_CHI_SQUARED = 25.0
MIN_EXAMPLES = 5
NEIGHBOURS = 25
BLOCK = 64
#: Examples' worth of the common rate of label 1 that is added to each vote.
PRIOR_WEIGHT = 1.0
_WORD = re.compile(r"\w+")


def terms(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return _WORD.findall(text.lower()) if text else []


class NearestExamples:
    """Unit vectors of examples as an inverted index with a bound for each term and block."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int):
        self.size = len(vectors)
        n_blocks = -(-self.size // BLOCK)
        self.weights = np.zeros((n_terms, n_blocks * BLOCK), np.float32)
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                self.weights[term, i] = weight
        self.bounds = self.weights.reshape(n_terms, n_blocks, BLOCK).max(axis=2)

    def search(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above 0, highest first, and their cosines."""
        rows, query = np.array(list(vector)), np.array(list(vector.values()), np.float32)
        best, found = np.zeros(0, np.float32), np.zeros(0, np.int64)
        bounds = query @ self.bounds[rows]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1]:
                break
            start = block * BLOCK
            cosines = query @ self.weights[rows, start:start + BLOCK]
            best, found = np.append(best, cosines), np.append(found, np.arange(start, start + BLOCK))
            order = np.lexsort((found, -best))[:k]
            best, found = best[order], found[order]
        return found[best > 0], best[best > 0]


@dataclass
class ToxicityModel:
    """What scoring needs: bounded by EXAMPLES and TERMS, whatever the corpus."""

    idf: dict[str, tuple[int, float]]
    vectors: list[dict[int, float]]
    labels: list[int]
    doc_ids: list[int]
    class_weights: tuple[float, float]
    #: Rate of label 1 among all examples, and among those without any of the terms.
    rate: float
    rate_without_terms: float

    def vector(self, found: list[str]) -> dict[int, float]:
        counts = Counter(t for t in found if t in self.idf)
        raw = {self.idf[t][0]: (1 + math.log(n)) * self.idf[t][1] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()} if norm else {}

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        votes = [PRIOR_WEIGHT * (1 - self.rate), PRIOR_WEIGHT * self.rate]
        for i, cosine in zip(found, cosines, strict=True):
            label = self.labels[i]
            votes[label] += self.class_weights[label] / (0.1 + math.sqrt(max(0.0, 2 - 2 * float(cosine))))
        return votes[1] / sum(votes)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, matched by ``doc_id``.

    Rows with a NULL label or without a document teach nothing; a document
    labelled both ways counts as toxic. Without any example every score is 0.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.withColumn("place", place).where(F.col("place") <= EXAMPLES).drop("place")
    # At most 2 * EXAMPLES ids.
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples")
    counts = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n = [counts.get(0, 0), counts.get(1, 0)]

    @F.pandas_udf("array<string>")
    def all_terms(texts: pd.Series) -> pd.Series:
        return texts.map(terms)

    tokens = examples.select("doc_id", "toxic", all_terms("text").alias("terms"))
    a, b = F.sum(F.col("toxic").cast("double")), F.sum(1.0 - F.col("toxic"))
    total = float(sum(n))
    by_term = (tokens.select("toxic", F.explode(F.array_distinct("terms")).alias("term"))
               .groupBy("term").agg(a.alias("a"), b.alias("b")).where(F.col("a") + F.col("b") >= MIN_EXAMPLES)
               .withColumn("c", n[1] - F.col("a")).withColumn("d", n[0] - F.col("b")))
    spread = (F.col("a") + F.col("b")) * (F.col("c") + F.col("d")) * n[0] * n[1]
    chi = total * F.pow(F.col("a") * F.col("d") - F.col("b") * F.col("c"), 2) / F.nullif(spread, F.lit(0.0))
    kept = (by_term.withColumn("chi", chi).where(F.col("chi") >= MIN_CHI_SQUARED)
            .orderBy(F.desc("chi"), "term").limit(TERMS).collect())
    idf = {r["term"]: (i, 1 + math.log(total / (r["a"] + r["b"]))) for i, r in enumerate(kept)}
    vocabulary = F.array(*(F.lit(t) for t in idf)) if idf else F.array().cast("array<string>")
    rows = (tokens.select("doc_id", "toxic", F.filter("terms", lambda t: F.array_contains(vocabulary, t)).alias("terms"))
            .collect())
    weights = tuple(totals.get(label, 0) / n[label] if n[label] else 0.0 for label in (0, 1))
    model = ToxicityModel(idf, [], [], [], weights, 0.0, 0.0)

    def rate(toxic: int, clean: int) -> float:
        share = toxic * weights[1] + clean * weights[0]
        return toxic * weights[1] / share if share else 0.0

    vectors = [(model.vector(r["terms"]), r["toxic"], r["doc_id"]) for r in rows]
    bare = Counter(label for vector, label, _ in vectors if not vector)
    model.rate, model.rate_without_terms = rate(n[1], n[0]), rate(bare[1], bare[0])
    # Examples with the same main term share blocks, which keeps the bounds tight.
    for vector, label, doc_id in sorted((v for v in vectors if v[0]),
                                        key=lambda v: (max(v[0], key=lambda t: (v[0][t], t)), sorted(v[0]), v[2])):
        model.vectors.append(vector)
        model.labels.append(label)
        model.doc_ids.append(doc_id)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence``: ids of the nearest toxic examples, nearest first.

    A text that is NULL, empty or without any of the model's terms has the rate
    of label 1 among the examples that are so, and no evidence.
    """

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = NearestExamples(model.vectors, len(model.idf))
        known = set(model.idf)
        for batch in texts:
            rows = []
            for text in batch:
                vector = model.vector([t for t in terms(text) if t in known])
                if not vector:
                    rows.append((model.rate_without_terms, []))
                    continue
                found, cosines = index.search(vector, NEIGHBOURS)
                rows.append((model.vote(found, cosines), [model.doc_ids[i] for i in found if model.labels[i]][:3]))
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return F.pandas_udf(score, "score double, evidence array<long>")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, learned from all ``labels`` of them."""
    found = toxicity(F.col("text"), learn_toxicity(docs, labels))
    return docs.where(found["score"] < 0.5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.evidence").alias("evidence"))

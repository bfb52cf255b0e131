"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte n-grams of its lower-cased letters,
weighted by TF-IDF and scaled to length one.  The training texts of each language
are clustered, so that a language with several kinds of text gets a centroid for
each.  The n-grams of whole training texts are counted in Spark tasks, and only the
vectors of a bounded sample are gathered for clustering.  A text takes the language of the centroid with the largest cosine.  A text
that is much farther from its centroid than any training text was is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.llm.folds import may_learn, sampled

UNKNOWN = "und"
GRAMS = 4096
CENTROIDS = 4
SAMPLE = 4000
LEAST_SAMPLE = 20
"""Texts sampled of each language even where ``SAMPLE`` would allow fewer."""

_FAR = 0.5
_BLOCK = 256

_LETTERS = np.arange(256, dtype=np.int64)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def gram_vectors(texts: list[bytes]) -> np.ndarray:
    """Damped n-gram counts, one row per UTF-8 text; ASCII other than letters counts as a space."""
    letters = _LETTERS[np.frombuffer(b"  " + b" ".join(texts) + b" ", dtype=np.uint8)]
    codes = (letters[:-2] * 7919 + letters[1:-1] * 613 + letters[2:] * 31) % GRAMS
    blank = 32 * (7919 + 613 + 31) % GRAMS
    counts, at = np.empty((len(texts), GRAMS), dtype=np.float32), 1
    for i, text in enumerate(texts):
        counts[i] = np.bincount(codes[at : at + len(text)], minlength=GRAMS)
        at += len(text) + 1
    counts[:, blank] = 0
    return np.log1p(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of length one by k-means on the cosine; starts from mutually distant rows."""
    chosen = [0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centers = rows[chosen]
    for _ in range(rounds):
        nearest = np.argmax(rows @ centers.T, axis=1)
        centers = _unit(np.stack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centers[c] for c in range(len(centers))]))
    return centers


@dataclass
class LanguageModel:
    """Centroids with the language and the least accepted cosine of each."""

    languages: list[str]
    weights: np.ndarray
    centers: np.ndarray
    language_of: np.ndarray
    least: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, languages: list[str]) -> LanguageModel:
        """Learn from the damped n-gram counts of texts (see :func:`gram_vectors`) and their languages."""
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        rows, labels = _unit(counts * weights), np.array(languages, dtype=object)
        names = sorted(set(languages))
        centers, language_of, least = [], [], []
        for number, name in enumerate(names):
            own = rows[labels == name]
            found = cluster(own, CENTROIDS)
            centers.append(found)
            language_of += [number] * len(found)
            least += [_FAR * float((own @ found.T).max(axis=1).min())] * len(found)
        return cls(names, weights, np.concatenate(centers), np.array(language_of), np.array(least))

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the language, cosine to its centroid and whether the text is too far from it."""
        cosines = _unit(gram_vectors(texts) * self.weights) @ self.centers.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
        return self.language_of[best], score, score < self.least[best]


def _sparse_vectors(texts: pa.Array) -> pa.Array:
    """The non-zero damped n-gram counts of whole texts."""
    parts = []
    for at in range(0, len(texts), _BLOCK):
        rows = gram_vectors([t.as_py() for t in texts[at : at + _BLOCK]])
        text, gram = np.nonzero(rows)
        offsets = pa.array(np.searchsorted(text, np.arange(len(rows) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (gram.astype(np.int32), rows[text, gram])]
        parts.append(pa.StructArray.from_arrays(lists, ["grams", "counts"]))
    return pa.concat_arrays(parts)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on about ``sample`` labelled documents, as many of each language, and every label.

    With many languages the sample grows to ``LEAST_SAMPLE`` documents of each.  Only text and
    lang of documents outside the held-out part are used; texts without a letter teach
    nothing.  None if there is nothing to learn from.
    """
    labelled = docs.where(may_learn(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).collect()  # one row per language
    if not counts:
        return None
    each = max(sample / len(counts), LEAST_SAMPLE)
    shares = docs.sparkSession.createDataFrame([(r.lang, min(1.0, each / r.texts)) for r in counts], "lang string, share double")
    rows = labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(sampled(F.col("doc_id"), F.col("share")))
    vector = F.arrow_udf(_sparse_vectors, "struct<grams:array<int>,counts:array<float>>")(F.col("text").cast("binary"))
    found = rows.select("lang", F.xxhash64("text").alias("place"), vector.alias("vector"))
    found = found.select("lang", "place", "vector.*").toArrow().sort_by([("lang", "ascending"), ("place", "ascending")]).combine_chunks()
    if not len(found):
        return None
    vectors = np.zeros((len(found), GRAMS), dtype=np.float32)
    text = np.repeat(np.arange(len(found)), pc.list_value_length(found["grams"]).to_numpy())
    vectors[text, pc.list_flatten(found["grams"]).to_numpy()] = pc.list_flatten(found["counts"]).to_numpy()
    return LanguageModel.fit(vectors, found["lang"].to_pylist())


def language_of(text: Column, model: LanguageModel | None, docs: DataFrame) -> Column:
    """A struct column: lang (``und`` for a text without letters), score and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        fitted, parts = shared.value, []
        for at in range(0, len(texts), _BLOCK):
            number, score, far = fitted.predict([t.as_py() or b"" for t in texts[at : at + _BLOCK]])
            names = [fitted.languages[n] for n in number]
            parts.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score.astype(float)), pa.array(far)], ["lang", "score", "rejected"]))
        return pa.concat_arrays(parts)

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), (~has_letter).alias("rejected"))
    return F.when(has_letter, identify(text.cast("binary"))).otherwise(nothing) if model else nothing


def identify_languages(docs: DataFrame) -> DataFrame:
    """The documents with a column ``language`` (lang, score, rejected) instead of any of that name.

    Every row is kept.  A text that is NULL or has no letter is rejected with
    language ``und`` and score 0.  Without any labelled row to learn from, the
    language of every text is ``und`` and only texts without letters are rejected.
    """
    return docs.withColumn("language", language_of(F.col("text"), learn_languages(docs), docs))

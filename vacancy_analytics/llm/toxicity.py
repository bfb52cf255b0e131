"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause from left to right.  One recognises
threats (an intention, a violent verb, a target), one weakens insults inside reported
speech, one weakens insults shortly after a negation, and one strengthens insults in
a clause that addresses somebody.  They are composed into a single machine, which
gives every insult or threat it completes a factor.  A clause scores the sum of
its insults' weights times their factors, and the clauses of a text add up.

Which words insult, and how strongly, is learned from labelled documents of any
language: a word's weight is its log odds of standing in toxic rather than other
texts.  Word stems are learned in the same way, for languages that inflect or compound an
insult so freely that few forms return.  A stem counts only in texts where it recurs, and
there once for each word that begins with it.  A logistic curve, fitted on documents that the weights were not taken
from, turns the sum into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.llm.folds import may_learn, sampled

SAMPLE = 20_000
MOST_INSULTS = 5_000
THRESHOLD = 0.3
_LEAST_TEXTS = 4
_LEAST_WEIGHT = 3.5
_THREAT_WEIGHT = 4.0
_STEM_LENGTHS = (4, 5, 6)
_RECURS = 0.01

# Words that steer the grammar, in English, German, French and Spanish.
NEGATIONS = "not no never nobody isn aren wasn don doesn nicht kein keine nie ne pas jamais nunca jamás".split()
TARGETS = "you your yours u du dich dir ihr euch tu te toi vous tú ti usted ustedes".split()
INTENTIONS = "will gonna shall must should werde werden muss vais va allons voy vamos".split()
VIOLENCE = "kill hurt beat stab shoot strangle töten schlagen umbringen tuer frapper matar golpear".split()
REPORTS = "said says wrote called quoted quote claimed sagte schrieb nannte dit écrit dijo escribió llamó".split()

_WORDS = re.compile(r"[^\W\d_]+")
_CLAUSES = re.compile(r"[.!?;\n]+")

Machine = dict[tuple, dict[str, tuple[tuple, str, float]]]
_SYMBOLS = "INYWVR."  # insult, negation, target, intention, violence, report, any other word


def _machine(states: list, rule) -> Machine:
    """A transducer from a rule (state, symbol) -> (next state, output symbol, factor)."""
    return {(s,): {x: ((r := rule(s, x))[0:1], r[1], r[2]) for x in _SYMBOLS + "T"} for s in states}


def _threats(state: int, symbol: str) -> tuple[int, str, float]:
    """Intention, then violence, then a target: the target completes a threat (T)."""
    if state == 2 and symbol == "Y":
        return 0, "T", 1.0
    return {"W": 1, "V": 2 if state else 0}.get(symbol, state), symbol, 1.0


def _reports(state: int, symbol: str) -> tuple[int, str, float]:
    return int(state or symbol == "R"), symbol, 0.5 if state and symbol in "IT" else 1.0


def _negations(state: int, symbol: str) -> tuple[int, str, float]:
    """A negation reaches the three words after it."""
    return 3 if symbol == "N" else max(0, state - 1), symbol, 0.5 if state and symbol in "IT" else 1.0


def _targets(state: int, symbol: str) -> tuple[int, str, float]:
    return int(state or symbol == "Y"), symbol, 1.5 if state and symbol == "I" else 1.0


def compose(first: Machine, second: Machine) -> Machine:
    """The transducer that feeds the output of ``first`` to ``second`` and multiplies their factors."""
    return {
        a + b: {
            x: (a2 + second[b][y][0], second[b][y][1], factor * second[b][y][2])
            for x, (a2, y, factor) in first[a].items()
        }
        for a in first
        for b in second
    }


GRAMMAR = compose(
    compose(_machine([0, 1, 2], _threats), _machine([0, 1], _reports)),
    compose(_machine([0, 1, 2, 3], _negations), _machine([0, 1], _targets)),
)
_START = (0, 0, 0, 0)
_KINDS = {
    **dict.fromkeys(REPORTS, "R"), **dict.fromkeys(VIOLENCE, "V"), **dict.fromkeys(INTENTIONS, "W"),
    **dict.fromkeys(TARGETS, "Y"), **dict.fromkeys(NEGATIONS, "N"),
}


def clause_score(words: list[str], insults: dict[str, float]) -> float:
    """Run one clause through the grammar and add up what it completes."""
    state, total = _START, 0.0
    for word in words:
        symbol = "I" if word in insults else _KINDS.get(word, ".")
        state, out, factor = GRAMMAR[state][symbol]
        if out == "I":
            total += factor * insults[word]
        elif out == "T":
            total += factor * _THREAT_WEIGHT
    return total


def stems(word: str) -> list[str]:
    """The beginnings of a word, each with a ``*`` so that it differs from a whole word."""
    return [word[:n] + "*" for n in _STEM_LENGTHS if len(word) >= n]


def recurring_stems(words: list[str]) -> set[str]:
    """Stems of at least two words of a text and of at least one in a hundred."""
    counts = Counter()
    for word, n in Counter(words).items():
        for stem in stems(word):
            counts[stem] += n
    return {stem for stem, n in counts.items() if n >= max(2, _RECURS * len(words))}


def insults_in(words: list[str], insults: dict[str, float]) -> dict[str, float]:
    """The insulting words of a text, each with the larger of its own weight and those of its recurring stems."""
    distinct = set(words)
    found = {word: insults[word] for word in distinct if word in insults}
    stemmed = {word: known for word in distinct if (known := [s for s in stems(word) if s in insults])}
    recurring = recurring_stems(words) if stemmed else set()
    for word, known in stemmed.items():
        weights = [insults[stem] for stem in known if stem in recurring]
        if weights:
            found[word] = max(*weights, found.get(word, 0.0))
    return found


def text_score(text: str | None, insults: dict[str, float]) -> float:
    """The sum over all clauses of a text; 0 for a NULL or empty one."""
    text = (text or "").lower()
    words = _WORDS.findall(text)
    found = insults_in(words, insults)
    if not found and set(words).isdisjoint(VIOLENCE):
        return 0.0
    return sum(clause_score(_WORDS.findall(clause), found) for clause in _CLAUSES.split(text))


@dataclass
class ToxicityModel:
    insults: dict[str, float]
    slope: float
    offset: float


def insult_weights(texts: DataFrame) -> dict[str, float]:
    """Words and stems that clearly mark toxic texts, with their log odds.  ``texts``: words (distinct), toxic.

    A word or stem counts if it stands in several toxic texts, is over thirty times as frequent
    in them as in others, and has a likelihood ratio too large to be chance among as
    many words as were compared.  At most ``MOST_INSULTS`` words, the surest first.
    """
    totals = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return {}
    a, b = F.col("seen"), F.col("n") - F.col("seen")
    share = totals[0] / (totals[0] + totals[1])
    odds = F.log((a + 0.5) / (totals[0] + 1)) - F.log((b + 0.5) / (totals[1] + 1))
    ratio = 2 * (a * F.log(a / (F.col("n") * share)) + F.when(b > 0, b * F.log(b / (F.col("n") * (1 - share)))).otherwise(0))
    words = texts.select(F.explode("words").alias("word"), "toxic").groupBy("word")
    counted = words.agg(F.count_if("toxic").alias("seen"), F.count(F.lit(1)).alias("n")).where(a >= _LEAST_TEXTS)
    compared = counted.count()
    sure = counted.select("word", odds.alias("weight"), ratio.alias("ratio")).where(
        (F.col("weight") >= _LEAST_WEIGHT) & (F.col("ratio") >= 2 * np.log(max(compared, 1)) + 8)
    )
    return {r["word"]: r["weight"] for r in sure.orderBy(F.desc("ratio"), "word").limit(MOST_INSULTS).collect()}


def fit_curve(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, with a weak pull towards (1, -2)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    prior, pull = np.array([1.0, -2.0]), np.array([1.0, 0.1])

    def loss(weights: np.ndarray) -> float:
        odds = x @ weights
        return float((np.logaddexp(0, odds) - toxic * odds).sum() + (pull * (weights - prior) ** 2).sum() / 2)

    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return max(float(weights[0]), 0.05), float(weights[1])


def words_and_stems(text: Column) -> Column:
    """The distinct words of a text and its recurring stems, as an array column."""

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        words = [_WORDS.findall(t.as_py().lower()) for t in texts]
        return pa.array([[*set(own), *recurring_stems(own)] for own in words], pa.list_(pa.string()))

    return split(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` labelled documents outside the held-out part.

    A document labelled twice is toxic if one label says so; NULL labels are passed
    over, and equal texts count once.  Without toxic and other examples no word is an
    insult and only threats score.
    """
    usable = labels.where(may_learn(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(sampled(F.col("doc_id"), share)).groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    texts = (
        docs.select("doc_id", "text").where("text is not null")
        .join(F.broadcast(chosen), "doc_id")  # bounded by the sample size
        .groupBy(F.xxhash64("text").alias("text_hash")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        .withColumn("words", words_and_stems(F.col("text")))
        .persist()
    )
    try:
        half = F.pmod("text_hash", F.lit(2)) == 0
        first = insult_weights(texts.where(half))
        checked = texts.where(~half).select(grammar_score(F.col("text"), first, docs).alias("score"), "toxic").collect()
        insults = insult_weights(texts)
    finally:
        texts.unpersist()
    scores, toxic = np.array([r["score"] for r in checked]), np.array([float(r["toxic"]) for r in checked])
    return ToxicityModel(insults, *fit_curve(scores, toxic))


def grammar_score(text: Column, insults: dict[str, float], docs: DataFrame) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(insults)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([text_score(t.as_py(), shared.value) for t in texts], pa.float64())

    return score(text)


def toxicity_of(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability that a reader would call the text of a document toxic, as a column of ``docs``.

    NULL and empty texts get the probability of a text without any insult.
    """
    model = learn_toxicity(docs, labels)
    odds = F.lit(model.slope) * grammar_score(F.col("text"), model.insults, docs) + F.lit(model.offset)
    return 1 / (1 + F.exp(-odds))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its probability in a column ``toxicity``, which replaces any of that name."""
    return docs.withColumn("toxicity", toxicity_of(docs, labels))

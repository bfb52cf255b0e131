"""Language and toxicity models: held-out accuracy, odd texts and the grammar's rules."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.texts import documents
from vacancy_analytics.llm import language_id, toxicity
from vacancy_analytics.llm.folds import is_held_out


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    found = language_id.identify_languages(docs).where(is_held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    right = found.where(F.col("language.lang") == F.col("lang")).count()
    assert right / found.count() > 0.97


def test_texts_without_letters_and_far_texts_are_rejected(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 %", "en"), (-4, "漢字仮名交じり文" * 20, None)], docs.schema)
    rows = {r.doc_id: r.language for r in language_id.identify_languages(docs.unionByName(odd)).where("doc_id < 0").collect()}
    assert all(r.rejected for r in rows.values())
    assert [rows[i].lang for i in (-1, -2, -3)] == ["und"] * 3 and rows[-4].lang != "und"


def test_languages_equal_a_plain_search_for_the_nearest_centroid(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs)

    def plain(text):
        letters = [c if c >= 128 or chr(c).isalpha() else 32 for c in text.encode().lower()]
        padded = [32, *letters, 32]
        grams = Counter(g for g in zip(padded, padded[1:], padded[2:]) if g != (32, 32, 32))
        places = Counter()
        for (a, b, c), n in grams.items():
            places[(a * 7919 + b * 613 + c * 31) % language_id.GRAMS] += n
        vector = {p: math.log1p(n) * float(model.weights[p]) for p, n in places.items()}
        length = math.sqrt(sum(v * v for v in vector.values()))
        cosines = [sum(v * float(center[p]) for p, v in vector.items()) / length for center in model.centers]
        return model.languages[model.language_of[cosines.index(max(cosines))]], max(cosines)

    rows = docs.select("text", language_id.language_of(F.col("text"), model, docs).alias("found")).where(r"text rlike '\\p{L}'").limit(60).collect()
    for r in rows:
        name, score = plain(r.text)
        assert r.found.lang == name and abs(r.found.score - score) < 1e-3


def test_every_label_is_learned_from_whole_texts(spark):
    # Invented languages: each has its own letters, which stand only behind a long run of digits.
    rng = random.Random(9)
    rows = []
    for i in range(4800):
        own = random.Random(i % 120).sample("abcdefghijklmnopqrstuvwxyz", 5)
        rows.append((i, "7 " * 11_000 * (i % 40 == 0) + " ".join("".join(rng.choices(own, k=4)) for _ in range(40)), f"l{i % 120}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    held = language_id.identify_languages(docs).where(is_held_out(F.col("doc_id"))).select("lang", "language.lang").toDF("lang", "found").collect()
    assert len({r.lang for r in held}) > 100 and sum(r.lang == r.found for r in held) > 0.97 * len(held)


def test_nothing_to_learn_from(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    rows = language_id.identify_languages(docs).collect()
    assert {r.language.lang for r in rows} == {"und"} and not all(r.language.rejected for r in rows)
    assert language_id.identify_languages(docs.limit(0)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).where("toxicity < 0.3").count() == docs.count()


def test_grammar_weighs_context():
    insults = {"oaf": 4.0}
    plain = toxicity.text_score("What an oaf", insults)
    assert plain == 4.0 and toxicity.text_score(None, insults) == toxicity.text_score("A calm day.", insults) == 0
    assert toxicity.text_score("You oaf", insults) > plain > toxicity.text_score("not an oaf", insults)
    assert toxicity.text_score("They said an oaf came", insults) < plain
    assert toxicity.text_score("Not today. An oaf", insults) == plain
    assert toxicity.text_score("I will hurt you", {}) > 0 == toxicity.text_score("The shoes hurt", {})


def test_learned_insults_are_found_in_held_out_texts(spark):
    # Invented words; "grobble" and "snerk" play the insults.
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        words = [rng.choice("lorem ipsum dolor sit amet magna".split()) for _ in range(20)]
        if toxic:
            words[7], words[12] = rng.choice(["grobble", "snerk"]), "snerk"
        rows.append((i, " ".join(words) + f" {i}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").union(table.select("doc_id", F.lit(None))))
    held = scored.where(is_held_out(F.col("doc_id"))).join(table.select("doc_id", "toxic"), "doc_id").collect()
    assert held and all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in held)


def test_recurring_stems_are_found_in_forms_never_seen(spark):
    # Invented words; "snark" plays an insult that is compounded anew each time.
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        words = [rng.choice("lorem ipsum dolor sit amet magna".split()) for _ in range(60)]
        ending = "".join(rng.choices("abcdefghij", k=6))
        if i % 6 == 0:
            words[7], words[12], words[40] = (f"snark{ending}{end}" for end in ("a", "b", "c"))
        elif i % 6 == 1:
            words[7], words[12], words[40] = (f"{start}{ending}" for start in ("pl", "tr", "snark" if i % 300 == 1 else "gr"))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, table.select("doc_id", "toxic"))
    held = scored.where(is_held_out(F.col("doc_id"))).collect()
    assert any(r.toxic for r in held) and all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in held)

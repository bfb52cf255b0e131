"""Learning jobs judged on held-out rows that the tests build."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import raw_df, row
from vacancy_analytics.operators.learning import salary_estimator, title_category_classifier
from vacancy_analytics.operators.staging import stg_postings

# Invented vocabulary: each category has its own words, so the category can be learnt.
WORDS = {
    "it-jobs": ["developer", "software", "cloud", "data"],
    "teaching-jobs": ["teacher", "school", "pupils", "classroom"],
    "retail-jobs": ["store", "shop", "sales", "customer"],
}


def test_classifier_learns_category_words(spark):
    rows = []
    for i in range(600):
        tag = list(WORDS)[i % 3]
        words = WORDS[tag]
        rows.append(row(job_id=f"{i:05d}", category_tag=tag, title=f"{words[i % 4]} role", description=f"{words[(i + 1) % 4]} team"))
    rows.append(row(job_id="99999", category_tag=None, title="software developer", description="cloud"))
    out = title_category_classifier(raw_df(spark, rows), evaluation=True).cache()
    held = out.where(F.col("split") == "held_out")
    accuracy = held.where(F.col("category_tag") == F.col("predicted_category")).count() / held.count()
    assert held.count() > 50 and accuracy > 0.9
    assert out.where(F.col("job_id") == "99999").first().predicted_category == "it-jobs"
    assert out.count() == len(rows)


def test_salary_estimator_beats_the_mean_on_held_out_rows(spark):
    base = {"it-jobs": 60000.0, "teaching-jobs": 35000.0, "retail-jobs": 25000.0}
    rows = []
    for i in range(900):
        tag = list(base)[i % 3]
        mid = base[tag] + (i % 7) * 500.0
        missing = i % 10 == 0
        rows.append(
            row(
                job_id=f"{i:05d}",
                category_tag=tag,
                salary_min=None if missing else mid - 2000.0,
                salary_max=None if missing else mid + 2000.0,
            )
        )
    out = salary_estimator(stg_postings(raw_df(spark, rows)), evaluation=True).toPandas()
    assert len(out) == len(rows)
    assert out[out.is_estimated].salary_mid_filled.notna().all()
    held = out[out.is_held_out & out.salary_mid.notna()]
    mean = out[~out.is_held_out].salary_mid.mean()
    model_error = (held.salary_mid - held.estimated_mid).abs().mean()
    mean_error = (held.salary_mid - mean).abs().mean()
    assert model_error < 0.5 * mean_error

"""Data-quality checks: each check counts the violations of one assertion.

A check returns one row ``(relation, check_kind, column_name, failures,
passed)``.  Checks of one relation that a single aggregation can answer
(not-null, range, expression, accepted values) are evaluated together in one
aggregation over one scan; uniqueness, relationships and the country
mapping are one aggregation or anti-join each.  All checks of a report are unioned into one
DataFrame, so one action evaluates the lot.

Failure counts follow one rule: violating rows for not-null, range and
expression checks (a NULL side passes an expression or a range); distinct
repeated non-NULL values for uniqueness; distinct non-NULL values outside
the list for accepted values; child rows whose non-NULL key has no parent
for relationships.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.config import TAG_TYPES, UNKNOWN

from vacancy_analytics.schemas import CHECK_RESULT

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


@dataclass
class Check:
    """One assertion on a named relation."""

    relation: str
    kind: str
    column: str | None = None
    values: list[Any] | None = None
    min_value: float | None = None
    max_value: float | None = None
    predicate: Callable[[], Column] | None = None
    where: Callable[[], Column] | None = None
    parent: str | None = None
    parent_column: str | None = None
    label: str | None = None
    extra: dict = field(default_factory=dict)


def not_null(relation: str, column: str, where: Callable[[], Column] | None = None) -> Check:
    return Check(relation, "not_null", column, where=where)


def unique(relation: str, column: str) -> Check:
    return Check(relation, "unique", column)


def accepted_values(relation: str, column: str, values: list[Any]) -> Check:
    return Check(relation, "accepted_values", column, values=values)


def accepted_range(relation: str, column: str, min_value=None, max_value=None) -> Check:
    return Check(relation, "accepted_range", column, min_value=min_value, max_value=max_value)


def expression(relation: str, label: str, predicate: Callable[[], Column]) -> Check:
    return Check(relation, "expression", None, predicate=predicate, label=label)


def relationships(relation: str, column: str, parent: str, parent_column: str) -> Check:
    return Check(relation, "relationships", column, parent=parent, parent_column=parent_column)


def country_mapping(relation: str = "dim_location") -> Check:
    return Check(relation, "country_mapping", "country_code", parent="country_codes")


def _row_violation(check: Check) -> Column:
    """Condition that is TRUE exactly on a violating row of a row-level check."""
    scope = check.where() if check.where is not None else F.lit(True)
    if check.kind == "not_null":
        bad = F.col(check.column).isNull()
    elif check.kind == "expression":
        bad = ~check.predicate()
    elif check.kind == "accepted_range":
        c = F.col(check.column)
        conds = []
        if check.min_value is not None:
            conds.append(c < F.lit(check.min_value))
        if check.max_value is not None:
            conds.append(c > F.lit(check.max_value))
        bad = reduce(lambda a, b: a | b, conds) if conds else F.lit(False)
    else:
        raise ValueError(check.kind)
    return scope & bad


ROW_LEVEL = {"not_null", "expression", "accepted_range", "accepted_values"}


def _aggregate(check: Check, df: DataFrame) -> Column:
    """The failure count of a check that one aggregation over its relation can compute."""
    if check.kind == "accepted_values":
        c = F.col(check.column)
        allowed = [F.lit(v).cast(df.schema[check.column].dataType) for v in check.values]
        scope = check.where() if check.where is not None else F.lit(True)
        return F.count_distinct(F.when(scope & c.isNotNull() & ~c.isin(*allowed), c))
    return F.count_if(_row_violation(check))


def _result(df: DataFrame, check: Check) -> DataFrame:
    """Turn a one-row ``failures`` frame into a check result row."""
    return df.select(
        F.lit(check.relation).alias("relation"),
        F.lit(check.kind).alias("check_kind"),
        F.lit(check.column).cast("string").alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def _set_level(check: Check, relations: dict[str, DataFrame]) -> DataFrame:
    df = relations[check.relation]
    if check.where is not None:
        df = df.where(check.where())
    if check.kind == "unique":
        c = F.col(check.column)
        repeated = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return repeated.agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "relationships":
        parent = relations[check.parent].select(F.col(check.parent_column).alias("_parent_key")).distinct()
        # one row per key meets the parent table, however many rows share a key
        child = df.groupBy(F.col(check.column).alias("_child_key")).agg(F.count(F.lit(1)).alias("n")).where("_child_key is not null")
        orphans = child.join(parent, child["_child_key"] == parent["_parent_key"], "left_anti")
        return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    if check.kind == "country_mapping":
        return country_mapping_violations(df, relations[check.parent]).agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(check.kind)


def country_mapping_violations(dim_loc: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Location rows with a country code whose (code, name) pair is not in the lookup.

    A NULL country name never matches; repeated pairs stay repeated.
    """
    seed = country_codes.select(F.col("country_code").alias("_code"), F.col("country_name").alias("_name"))
    locs = dim_loc.where(F.col("country_code").isNotNull()).select("country_code", "country_name")
    cond = (locs["country_code"] == seed["_code"]) & (locs["country_name"] == seed["_name"])
    return locs.join(seed, cond, "left_anti")


def evaluate(checks: list[Check], relations: dict[str, DataFrame]) -> DataFrame:
    """Evaluate checks against named relations; one result row per check, in order."""
    parts: list[DataFrame] = []
    by_relation: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        if chk.kind in ROW_LEVEL:
            by_relation.setdefault(chk.relation, []).append((i, chk))
    ordered: dict[int, DataFrame] = {}
    for rel, items in by_relation.items():
        df = relations[rel]
        counts = df.agg(*[_aggregate(c, df).alias(f"f{i}") for i, c in items])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("ord"),
                        F.lit(c.relation).alias("relation"),
                        F.lit(c.kind).alias("check_kind"),
                        F.lit(c.column).cast("string").alias("column_name"),
                        F.col(f"f{i}").cast("long").alias("failures"),
                    )
                    for i, c in items
                ]
            )
        )
        ordered[min(i for i, _ in items)] = counts.select(rows.alias("r")).select("r.*")
    for i, chk in enumerate(checks):
        if chk.kind not in ROW_LEVEL:
            res = _result(_set_level(chk, relations), chk)
            ordered[i] = res.select(F.lit(i).alias("ord"), "relation", "check_kind", "column_name", "failures")
    for key in sorted(ordered):
        parts.append(ordered[key])
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.select(
        "ord", "relation", "check_kind", "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def results_only(evaluated: DataFrame) -> DataFrame:
    """Drop the ordering column of :func:`evaluate`."""
    return evaluated.select(*[f.name for f in CHECK_RESULT.fields])


def raw_checks(rel: str = "raw_postings") -> list[Check]:
    """The ten assertions on the stored raw table."""
    return [
        expression(rel, "salary_max >= salary_min", lambda: F.col("salary_max") >= F.col("salary_min")),
        unique(rel, "job_id"),
        *[
            not_null(rel, c)
            for c in ["job_id", "category_tag", "salary_is_predicted", "created", "country", "search_params", "ingested_at"]
        ],
        accepted_values(rel, "salary_is_predicted", ["0", "1"]),
    ]


def staged_checks(rel: str = "stg_postings") -> list[Check]:
    """The nineteen assertions on the staged posting relation."""
    return [
        unique(rel, "job_id"),
        *[
            not_null(rel, c)
            for c in [
                "granularity_level", "posted_at_utc", "location_key", "country_code", "currency", "job_id",
                "company_key", "country_name", "area_level_2", "area_level_3", "area_level_4",
                "is_salary_predicted", "date_key",
            ]
        ],
        accepted_values(rel, "granularity_level", [1, 2, 3, 4]),
        accepted_values(rel, "currency", ["GBP", "UNKNOWN"]),
        accepted_values(rel, "contract_time", ["full_time", "part_time"]),
        accepted_values(rel, "contract_type", ["permanent", "contract"]),
        relationships(rel, "category_tag", "stg_category_pulls", "category_tag"),
    ]


def category_pull_checks(rel: str = "stg_category_pulls") -> list[Check]:
    """The five assertions on recovered category statistics."""
    return [
        accepted_range(rel, "reported_mean_salary", 10000, 250000),
        accepted_range(rel, "reported_total_count", 0, None),
        unique(rel, "category_tag"),
        not_null(rel, "category_tag"),
        not_null(rel, "category_label"),
    ]


def dimension_checks() -> list[Check]:
    """The twelve assertions on the category, company and location dimensions."""
    return [
        unique("dim_category", "category_key"),
        not_null("dim_category", "category_key"),
        not_null("dim_category", "tag_type"),
        accepted_values("dim_category", "tag_type", TAG_TYPES),
        relationships("dim_category", "category_key", "stg_category_pulls", "category_tag"),
        unique("dim_company", "company_key"),
        not_null("dim_company", "company_key"),
        not_null("dim_company", "company_name", where=lambda: F.col("company_key") != UNKNOWN),
        relationships("dim_company", "company_key", "stg_postings", "company_key"),
        unique("dim_location", "location_key"),
        not_null("dim_location", "location_key"),
        not_null("dim_location", "location_path"),
    ]


def calendar_checks(rel: str = "dim_date") -> list[Check]:
    """The twenty assertions on the calendar dimension."""
    names = F.array(*[F.lit(d) for d in DAY_NAMES])

    def weekday_matches_name() -> Column:
        return F.element_at(names, (F.col("day_of_week") + 1).cast("int")) == F.col("day_name")

    cols = [
        "full_date", "date_key", "day_of_month", "month_of_year", "month_name", "quarter_of_year",
        "year_number", "day_of_week", "day_name", "is_weekend",
    ]
    return [
        expression(rel, "day_of_week agrees with day_name", weekday_matches_name),
        unique(rel, "full_date"),
        unique(rel, "date_key"),
        *[not_null(rel, c) for c in cols],
        accepted_range(rel, "day_of_month", 1, 31),
        accepted_values(rel, "month_of_year", list(range(1, 13))),
        accepted_values(rel, "month_name", MONTH_NAMES),
        accepted_values(rel, "quarter_of_year", [1, 2, 3, 4]),
        accepted_values(rel, "day_of_week", list(range(0, 7))),
        accepted_values(rel, "day_name", DAY_NAMES),
        accepted_values(rel, "is_weekend", [True, False]),
    ]


def all_checks() -> list[Check]:
    """All 67 assertions of the warehouse."""
    return (
        raw_checks()
        + staged_checks()
        + category_pull_checks()
        + dimension_checks()
        + [country_mapping()]
        + calendar_checks()
    )


# Reference statements of the declared checks in DuckDB SQL, one union branch
# per assertion: (relation, check_kind, column_name, failures).
def _checked(branches: str) -> str:
    return f"""
select relation, check_kind, column_name, failures::bigint as failures, failures = 0 as passed
from ({branches})
"""


def _null_branch(relation: str, column: str, source: str, where: str = "true") -> str:
    return (f"select '{relation}' as relation, 'not_null' as check_kind, '{column}' as column_name, "
            f"count(*) filter (where {column} is null and {where}) as failures from {source}")


def _unique_branch(relation: str, column: str, source: str) -> str:
    return (f"select '{relation}' as relation, 'unique' as check_kind, '{column}' as column_name, "
            f"count(*) as failures from "
            f"(select {column} from {source} where {column} is not null group by 1 having count(*) > 1)")


def _values_branch(relation: str, column: str, source: str, allowed: str) -> str:
    return (f"select '{relation}' as relation, 'accepted_values' as check_kind, '{column}' as column_name, "
            f"count(distinct {column}) filter (where {column} not in ({allowed})) as failures from {source}")


RAW_CHECKS_SQL = _checked(" union all ".join(
    ["select 'raw_postings' as relation, 'expression' as check_kind, null::varchar as column_name, "
     "count(*) filter (where salary_max < salary_min) as failures from raw_postings",
     _unique_branch("raw_postings", "job_id", "raw_postings")]
    + [_null_branch("raw_postings", c, "raw_postings")
       for c in ["job_id", "category_tag", "salary_is_predicted", "created", "country", "search_params",
                 "ingested_at"]]
    + [_values_branch("raw_postings", "salary_is_predicted", "raw_postings", "'0', '1'")]
))

"""Clusters of re-posted adverts: connected components over shared links.

Two stored rows are linked when their ``redirect_url`` texts are equal, or
when employer key, cleaned title and cleaned description are all present
and equal.  Rows sharing a value form a *group*; instead of emitting every
pair inside a group, each row is linked to the group's least advert id.  The
components of these links are the clusters, named by their least advert id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.config import UNKNOWN
from vacancy_analytics.functions import clean, company_key, parse_posting_time, utc_wall_clock
from vacancy_analytics.operators.components import connected_components
from vacancy_analytics.operators.level_join import level_left_join
from vacancy_analytics.operators.reports import POSTING_TIME_SQL
from vacancy_analytics.sources.scratch import Scratch

_MICROS_PER_DAY = 86_400_000_000


def link_groups(raw: DataFrame) -> DataFrame:
    """(job_id, group) memberships of all rows."""
    key = company_key(clean("company"))
    title, desc = clean("title"), clean("description")
    url_group = F.when(F.col("redirect_url").isNotNull(), F.concat(F.lit("u"), F.col("redirect_url")))
    content_group = F.when(
        (key != UNKNOWN) & title.isNotNull() & desc.isNotNull(),
        F.concat(F.lit("c"), F.to_json(F.array(key, title, desc))),
    )
    members = raw.select(
        "job_id", F.explode(F.array_compact(F.array(url_group, content_group))).alias("grp")
    )
    return members


def cluster_labels(raw: DataFrame) -> DataFrame:
    """(job_id, label) of every row that shares a group: the least job_id reachable through groups."""
    scratch = Scratch(raw.sparkSession, "repost-clusters")
    members = scratch.store(link_groups(raw), "members")
    groups = members.groupBy("grp").agg(F.min("job_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = scratch.store(groups.where("n >= 2").select("grp", "first"), "groups")
    links = scratch.store(members.join(shared, "grp").select("job_id", "first").distinct(), "links")
    roots = connected_components(links.select(F.col("job_id").alias("src"), F.col("first").alias("dst")), scratch)
    rows = links.select("job_id").distinct().join(roots.withColumnRenamed("node", "job_id"), "job_id", "left")
    return scratch.store(rows.select("job_id", F.coalesce("root", "job_id").alias("label")), "labels")


def repost_clusters(raw: DataFrame) -> DataFrame:
    """One row per stored row in a cluster of two or more: job_id, cluster_id, cluster_size."""
    labels = cluster_labels(raw)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    sizes = Scratch(raw.sparkSession, "repost-sizes").store(sizes, "sizes")  # so that Spark can divide a large cluster
    return labels.join(sizes, "label").select(
        "job_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def repost_lag(raw: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per repost cluster: how long after its first posting the reposts came, and how many changed the salary.

    The first posting is the row with the earliest posting time (rows
    without one come last, ties go to the least job_id); every other row is a
    repost.  ``lag_days`` of a repost is the whole days, rounded down, from
    the first posting time to its own, NULL if either is missing.  A repost
    changes the salary when its (salary_min, salary_max) differs from the
    first row's, NULL equal to NULL.

    The first row per cluster is a ``min_by`` aggregate (combined map-side);
    it is joined back to the members on cluster_id, with the members of a large
    cluster dealt over several tasks.
    """
    posted = F.unix_micros(parse_posting_time(F.col("created")))
    rows = clusters.join(
        raw.select("job_id", posted.alias("posted_us"), "salary_min", "salary_max"), "job_id"
    )
    order = F.struct(F.col("posted_us").isNull(), F.col("posted_us"), F.col("job_id"))
    firsts = rows.groupBy("cluster_id").agg(
        F.min_by(F.struct("job_id", "posted_us", "salary_min", "salary_max"), order).alias("f")
    )
    reposts = level_left_join(rows, firsts, "cluster_id", "job_id").where(F.col("job_id") != F.col("f.job_id"))
    lag = F.floor((F.col("posted_us") - F.col("f.posted_us")) / F.lit(_MICROS_PER_DAY))
    changed = ~(
        F.col("salary_min").eqNullSafe(F.col("f.salary_min")) & F.col("salary_max").eqNullSafe(F.col("f.salary_max"))
    )
    agg = reposts.groupBy("cluster_id", "cluster_size", "f").agg(
        F.count(F.lit(1)).alias("reposts"),
        F.avg(lag).alias("mean_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(changed).alias("salary_changed"),
    )
    return agg.select(
        "cluster_id",
        "cluster_size",
        F.col("f.job_id").alias("first_job_id"),
        utc_wall_clock(F.timestamp_micros(F.col("f.posted_us"))).alias("first_posted_at_utc"),
        "reposts",
        "mean_lag_days",
        "max_lag_days",
        "salary_changed",
        (F.col("salary_changed") / F.col("reposts")).alias("salary_changed_share"),
    )


# Reference statement of repost_clusters in DuckDB SQL over the stored rows
# (registered as a view under its name): every pair sharing a group is an
# edge, and a recursive closure finds each row's reachable rows.  It emits all
# pairs, so it only serves as a brute-force check on small tables.  DuckDB's
# trim() strips the same space characters as clean().
REPOST_CLUSTERS_SQL = f"""
with recursive cleaned as (
    select job_id, redirect_url,
           coalesce(lower(translate(nullif(trim(company), ''), 'İΣ', 'iσ')), '{UNKNOWN}') as company_key,
           nullif(trim(title), '') as title, nullif(trim(description), '') as description
    from raw_postings
),
members as (
    select job_id, 'u' || redirect_url as grp from cleaned where redirect_url is not null
    union all
    select job_id, 'c' || to_json([company_key, title, description])::varchar from cleaned
    where company_key <> '{UNKNOWN}' and title is not null and description is not null
),
edges as (
    select distinct a.job_id as src, b.job_id as dst
    from members a join members b on a.grp = b.grp and a.job_id <> b.job_id
),
reach(job_id, other) as (
    select distinct src, src from edges
    union
    select r.job_id, e.dst from reach r join edges e on e.src = r.other
),
labels as (select job_id, min(other) as cluster_id, count(distinct other) as cluster_size from reach group by 1)
select job_id, cluster_id, cluster_size::bigint as cluster_size from labels
"""

REPOST_LAG_SQL = f"""
with clusters as ({REPOST_CLUSTERS_SQL}),
rows as (
    select c.*, r.salary_min, r.salary_max,
           epoch_us({POSTING_TIME_SQL}) as posted_us
    from clusters c
    join (select *, nullif(trim(created), '') as t from raw_postings) r on r.job_id = c.job_id
),
ranked as (
    select *, row_number() over (
               partition by cluster_id order by posted_us is null, posted_us, job_id) as place
    from rows
),
pairs as (
    select r.*, f.job_id as first_job_id, f.posted_us as first_us,
           floor((r.posted_us - f.posted_us) / 86400000000.0) as lag,
           r.salary_min is distinct from f.salary_min or r.salary_max is distinct from f.salary_max as changed
    from ranked r join ranked f on f.cluster_id = r.cluster_id and f.place = 1
    where r.place > 1
)
select cluster_id, cluster_size, first_job_id,
       timezone('UTC', make_timestamptz(first_us)) as first_posted_at_utc,
       count(*)::bigint as reposts, avg(lag)::double as mean_lag_days, max(lag)::int as max_lag_days,
       count(*) filter (where changed)::bigint as salary_changed,
       (count(*) filter (where changed))::double / count(*) as salary_changed_share
from pairs
group by cluster_id, cluster_size, first_job_id, first_us
"""

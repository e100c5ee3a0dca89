"""Reference SQL (DuckDB dialect) for the postings and market jobs.

Each constant states what one job returns, over tables registered as views
under their own names (job_postings, target_roles, skill_catalog). The tests
run them in DuckDB and compare with the Spark jobs. They share two building
blocks: the current postings and the cleaned role list.
"""

from __future__ import annotations

from skillscope.functions.text import WHITESPACE

WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {WS})"


def _norm(c: str) -> str:
    s = _strip(f"coalesce({c}, 'Not Specified')")
    return f"CASE WHEN lower({s}) = 'not specified' THEN 'Not Specified' ELSE {s} END"


def _strict(c: str) -> str:
    s = _strip(f"replace(replace({c}, '$', ''), ',', '')")
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "title", "description", "pay_period", "work_type", "job_location", "applies", "remote_allowed",
    "views", "level", "sponsored", "compensation", "job_domain", "company_id", "ben_pack_id", "listed_at"])

CURRENT_POSTINGS_SQL = f"""
SELECT job_id, {_norm('title')} AS title, {_norm('description')} AS description,
       {_norm('pay_period')} AS pay_period, {_norm('work_type')} AS work_type,
       {_norm('job_location')} AS job_location, {_norm('level')} AS level,
       {_norm('job_domain')} AS job_domain, {_strict('compensation')} AS pay,
       applies, remote_allowed, views, sponsored, company_id, ben_pack_id, listed_at, scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY scraped_at DESC, {_TIES}) AS rn
      FROM job_postings) WHERE rn = 1
"""

ROLES_SQL = f"""
SELECT DISTINCT {_strip('role')} AS role, lower({_strip('role')}) AS role_key
FROM target_roles WHERE {_strip('role')} <> ''
"""

_BASE = f"WITH cp AS ({CURRENT_POSTINGS_SQL}), r AS ({ROLES_SQL}), " \
        "rp AS (SELECT r.role, cp.* FROM r JOIN cp ON contains(lower(cp.title), r.role_key))"

VALIDATE_POSTINGS_SQL = f"""
WITH f AS (
  SELECT job_id, scraped_at, 'bad_pay' AS reason FROM job_postings
  WHERE {_strip('compensation')} <> '' AND ({_strict('compensation')}) IS NULL
  UNION ALL
  SELECT job_id, scraped_at, 'no_description' FROM job_postings
  WHERE description IS NULL OR {_strip('description')} = ''
  UNION ALL
  SELECT job_id, scraped_at, 'no_title' FROM job_postings
  WHERE title IS NULL OR {_strip('title')} = '' OR lower({_strip('title')}) = 'not specified')
SELECT job_id, scraped_at, reason, count(*) AS n_rows FROM f GROUP BY ALL
"""

COMPARE_PAY_PARSERS_SQL = f"""
WITH c AS (SELECT compensation, count(*) AS n_rows FROM job_postings GROUP BY compensation),
p AS (SELECT compensation, n_rows, {_strict('compensation')} AS strict,
             regexp_replace(compensation, '[^0-9.]', '', 'g') AS digits FROM c),
q AS (SELECT *, CASE WHEN regexp_full_match(digits, '([0-9]+[.]?[0-9]*|[.][0-9]+)')
                     THEN TRY_CAST(digits AS DOUBLE) END AS lenient FROM p)
SELECT compensation, n_rows, strict, lenient,
       coalesce(strict = lenient, strict IS NULL AND lenient IS NULL) AS agree
FROM q
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings))
       AS duplicate_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings)) AS distinct_rows
FROM job_postings
"""

DATASET_OVERVIEW_SQL = f"""
WITH cp AS ({CURRENT_POSTINGS_SQL})
SELECT count(*) AS postings, count(DISTINCT title) AS distinct_titles,
       (SELECT count(DISTINCT skill) FROM skill_catalog) AS catalog_skills FROM cp
"""

DISTINCT_TITLES_SQL = f"""
WITH cp AS ({CURRENT_POSTINGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY title) AS INTEGER) AS position, title, n_postings
FROM (SELECT title, count(*) AS n_postings FROM cp GROUP BY title)
"""

MATCH_ROLES_SQL = f"{_BASE} SELECT role, job_id, title FROM rp"

ROLE_SUMMARY_SQL = f"""{_BASE},
v AS (SELECT role, 'work_type' AS f, work_type AS v FROM rp UNION ALL
      SELECT role, 'level', level FROM rp UNION ALL SELECT role, 'job_location', job_location FROM rp),
c AS (SELECT role, f, v, count(*) AS n FROM v
      WHERE v IS NOT NULL AND {_strip('v')} <> '' AND lower({_strip('v')}) <> 'not specified' GROUP BY ALL),
m AS (SELECT role, f, v FROM (SELECT *, row_number() OVER (PARTITION BY role, f ORDER BY n DESC, v) AS k FROM c)
      WHERE k = 1),
s AS (SELECT role, count(*) AS num_postings, avg(pay) AS avg_pay FROM rp GROUP BY role)
SELECT r.role, coalesce(s.num_postings, 0) AS num_postings, s.avg_pay,
  coalesce((SELECT v FROM m WHERE m.role = r.role AND f = 'work_type'), 'Not available') AS common_work_type,
  coalesce((SELECT v FROM m WHERE m.role = r.role AND f = 'level'), 'Not available') AS common_level,
  coalesce((SELECT v FROM m WHERE m.role = r.role AND f = 'job_location'), 'Not available') AS common_location
FROM r LEFT JOIN s USING (role)
"""

SALARY_STATS_SQL = f"""{_BASE},
s AS (SELECT role, count(*) AS n, avg(pay) AS a, max(pay) AS hi, min(pay) AS lo FROM rp
      WHERE pay IS NOT NULL GROUP BY role)
SELECT r.role, coalesce(n, 0) AS n_with_pay, a AS average_pay, hi AS highest_pay, lo AS lowest_pay
FROM r LEFT JOIN s USING (role)
"""


def _distribution(field: str) -> str:
    return f"""{_BASE}
SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY n DESC, {field}) AS INTEGER) AS rank,
       {field}, n AS n_postings
FROM (SELECT role, {field}, count(*) AS n FROM rp GROUP BY ALL)
"""


WORK_TYPE_DISTRIBUTION_SQL = _distribution("work_type")
LEVEL_DISTRIBUTION_SQL = _distribution("level")

TOP_DOMAINS_SQL = f"""{_BASE}
SELECT * FROM (
  SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY n DESC, job_domain) AS INTEGER) AS rank,
         job_domain, n AS n_postings
  FROM (SELECT role, job_domain, count(*) AS n FROM rp WHERE lower(job_domain) <> 'not specified' GROUP BY ALL))
WHERE rank <= 6
"""

TOP_COMPANIES_SQL = f"""{_BASE}
SELECT role, rank, CAST(company_id AS VARCHAR) AS company, n AS n_postings FROM (
  SELECT role, company_id, n,
         CAST(row_number() OVER (PARTITION BY role ORDER BY n DESC, company_id) AS INTEGER) AS rank
  FROM (SELECT role, company_id, count(*) AS n FROM rp WHERE company_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

SAMPLE_POSTINGS_SQL = f"""{_BASE}
SELECT role, rank, job_id, title, work_type, level, job_location AS location, pay, pay_period FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY job_id) AS INTEGER) AS rank FROM rp)
WHERE rank <= 10
"""

PAY_BY_ROLE_AND_LEVEL_SQL = f"""{_BASE}
SELECT role, level, count(*) AS n_with_pay, avg(pay) AS average_pay, max(pay) AS highest_pay,
       min(pay) AS lowest_pay
FROM rp WHERE pay IS NOT NULL GROUP BY ALL
"""

PAY_PERCENTILES_BY_ROLE_SQL = f"""{_BASE}
SELECT role, pay_period, count(*) AS n, quantile_cont(pay, 0.1) AS p10, quantile_cont(pay, 0.25) AS p25,
       quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75, quantile_cont(pay, 0.9) AS p90
FROM rp WHERE pay IS NOT NULL GROUP BY ALL
"""

REMOTE_AND_ENGAGEMENT_BY_ROLE_SQL = f"""{_BASE}
SELECT role, count(*) AS num_postings, count(*) FILTER (WHERE remote_allowed = 1) AS n_remote,
  count(*) FILTER (WHERE remote_allowed = 1) / count(*) AS remote_share,
  sum(applies) FILTER (WHERE applies IS NOT NULL AND views IS NOT NULL AND views > 0) AS total_applies,
  sum(views) FILTER (WHERE applies IS NOT NULL AND views IS NOT NULL AND views > 0) AS total_views,
  sum(applies) FILTER (WHERE applies IS NOT NULL AND views IS NOT NULL AND views > 0)
    / sum(views) FILTER (WHERE applies IS NOT NULL AND views IS NOT NULL AND views > 0) AS applies_per_view
FROM rp GROUP BY role
"""

# Catalog skills at their first ordinal, and each current posting's named skills.
_TAGS = f"""
sk AS (SELECT skill, min(ordinal) AS ordinal FROM skill_catalog GROUP BY skill),
tg AS (SELECT cp.job_id, sk.skill, sk.ordinal FROM cp JOIN sk
       ON contains(lower(cp.description), lower(sk.skill))
      AND regexp_matches(lower(cp.description),
                         '(^|[^a-z0-9])' || regexp_escape(lower(sk.skill)) || '([^a-z0-9]|$)'))
"""

TAG_SKILLS_BOUNDARY_SQL = f"""
WITH cp AS ({CURRENT_POSTINGS_SQL}), {_TAGS}
SELECT cp.job_id, coalesce(list(tg.skill ORDER BY tg.ordinal) FILTER (WHERE tg.skill IS NOT NULL),
                           []::VARCHAR[]) AS skills,
       CAST(count(tg.skill) AS INTEGER) AS n_skills
FROM cp LEFT JOIN tg USING (job_id) GROUP BY cp.job_id
"""

ROLE_SKILL_DEMAND_SQL = f"""{_BASE}, {_TAGS},
c AS (SELECT rp.role, tg.skill, tg.ordinal, count(*) AS n FROM rp JOIN tg USING (job_id) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY n DESC, ordinal) AS rank FROM c)
SELECT role, CAST(rank AS INTEGER) AS rank, skill, n AS n_postings,
       CASE WHEN n / max(n) OVER (PARTITION BY role) >= 0.66 THEN 'High'
            WHEN n / max(n) OVER (PARTITION BY role) >= 0.33 THEN 'Medium' ELSE 'Low' END AS priority
FROM k WHERE rank <= 10
"""

ROLE_PAY_BY_PERIOD_SQL = f"""{_BASE}
SELECT role, pay_period, count(*) AS n, avg(pay) AS mean_pay, quantile_cont(pay, 0.5) AS median_pay,
       min(pay) AS lowest_pay, max(pay) AS highest_pay
FROM rp WHERE pay IS NOT NULL GROUP BY ALL
"""

CLASSIFY_SKILL_AREA_SQL = f"""
WITH d AS ({ROLE_SKILL_DEMAND_SQL}),
a AS (SELECT skill, arg_min(area, ordinal) AS area FROM skill_catalog GROUP BY skill)
SELECT d.role, d.skill, coalesce(a.area, 'Tools') AS area,
       CAST(list_position(['Frontend', 'Backend', 'Database', 'Cloud', 'Tools', 'Soft Skills'],
                          coalesce(a.area, 'Tools')) AS INTEGER) AS area_order
FROM d LEFT JOIN a USING (skill)
"""

_NUMERIC = ["job_id", "applies", "remote_allowed", "views", "sponsored", "company_id", "ben_pack_id"]
PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM job_postings"
    for c in _NUMERIC)

MARKET_REPORT_BY_ROLE_SQL = f"""
WITH s AS ({ROLE_SUMMARY_SQL}), p AS ({SALARY_STATS_SQL}), d AS ({ROLE_SKILL_DEMAND_SQL}),
k AS (SELECT role, CAST(count(*) AS INTEGER) AS n, arg_min(skill, rank) AS top FROM d GROUP BY role)
SELECT s.role, s.num_postings, s.avg_pay, p.highest_pay, p.lowest_pay, s.common_work_type,
       s.common_level, s.common_location, coalesce(k.n, 0) AS n_required_skills, k.top AS top_skill
FROM s JOIN p USING (role) LEFT JOIN k USING (role)
"""

_COLUMNS = ["job_id", "title", "description", "pay_period", "work_type", "job_location", "applies",
            "remote_allowed", "views", "level", "sponsored", "compensation", "job_domain",
            "company_id", "ben_pack_id", "listed_at", "scraped_at"]
MISSING_VALUE_REPORT_SQL = "WITH m AS (" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"count(*) AS n FROM job_postings" for i, c in enumerate(_COLUMNS)) + """)
SELECT CAST(row_number() OVER (ORDER BY round_even(missing / n * 100 * 100, 0) / 100 DESC, pos) AS INTEGER)
         AS rank, column_name, missing, round_even(missing / n * 100 * 100, 0) / 100 AS percent
FROM m WHERE missing > 0
"""

ROLE_PAY_ANNUALIZED_SQL = f"""
WITH c AS ({CURRENT_POSTINGS_SQL}), m AS ({MATCH_ROLES_SQL}), s AS ({ROLE_SUMMARY_SQL}),
y AS (SELECT role, CASE upper(pay_period) WHEN 'YEARLY' THEN pay WHEN 'MONTHLY' THEN pay * 12 WHEN 'BIWEEKLY' THEN pay * 26
                   WHEN 'WEEKLY' THEN pay * 52 WHEN 'HOURLY' THEN CASE WHEN pay >= 10000 THEN pay ELSE pay * 2080 END END AS annual
      FROM m JOIN c USING (job_id) WHERE pay IS NOT NULL)
SELECT s.role, count(annual) AS n_annualized, count(y.role) - count(annual) AS n_no_period, avg(annual) AS mean_pay,
       median(annual) AS median_pay, min(annual) AS lowest_pay, max(annual) AS highest_pay
FROM s LEFT JOIN y ON s.role = y.role GROUP BY s.role
"""

ROLE_COMPARISON_SQL = f"""
WITH d AS ({ROLE_SKILL_DEMAND_SQL}), s AS ({ROLE_SUMMARY_SQL}), p AS ({ROLE_PAY_ANNUALIZED_SQL}),
k AS (SELECT role, list(skill ORDER BY rank) AS skills FROM d GROUP BY role),
f AS (SELECT role, skills, num_postings, median_pay FROM k JOIN s USING (role) JOIN p USING (role))
SELECT a.role AS role_a, b.role AS role_b, list_filter(a.skills, lambda x: list_contains(b.skills, x)) AS shared,
       list_filter(a.skills, lambda x: NOT list_contains(b.skills, x)) AS only_a,
       list_filter(b.skills, lambda x: NOT list_contains(a.skills, x)) AS only_b,
       len(shared) / (len(shared) + len(only_a) + len(only_b)) AS overlap,
       a.num_postings AS postings_a, b.num_postings AS postings_b, a.median_pay AS pay_a, b.median_pay AS pay_b
FROM f a JOIN f b ON a.role < b.role AND list_has_any(a.skills, b.skills)
"""

REFERENCE_SQL = {
    "role_pay_annualized": ROLE_PAY_ANNUALIZED_SQL,
    "role_comparison": ROLE_COMPARISON_SQL,
    "market_report_by_role": MARKET_REPORT_BY_ROLE_SQL,
    "missing_value_report": MISSING_VALUE_REPORT_SQL,
    "classify_skill_area": CLASSIFY_SKILL_AREA_SQL,
    "profile_numeric": PROFILE_NUMERIC_SQL,
    "role_pay_by_period": ROLE_PAY_BY_PERIOD_SQL,
    "tag_skills_boundary": TAG_SKILLS_BOUNDARY_SQL,
    "role_skill_demand": ROLE_SKILL_DEMAND_SQL,
    "current_postings": CURRENT_POSTINGS_SQL,
    "validate_postings": VALIDATE_POSTINGS_SQL,
    "compare_pay_parsers": COMPARE_PAY_PARSERS_SQL,
    "duplicate_row_count": DUPLICATE_ROW_COUNT_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "distinct_titles": DISTINCT_TITLES_SQL,
    "match_roles": MATCH_ROLES_SQL,
    "role_summary": ROLE_SUMMARY_SQL,
    "salary_stats": SALARY_STATS_SQL,
    "work_type_distribution": WORK_TYPE_DISTRIBUTION_SQL,
    "level_distribution": LEVEL_DISTRIBUTION_SQL,
    "top_domains": TOP_DOMAINS_SQL,
    "top_companies": TOP_COMPANIES_SQL,
    "sample_postings": SAMPLE_POSTINGS_SQL,
    "pay_by_role_and_level": PAY_BY_ROLE_AND_LEVEL_SQL,
    "pay_percentiles_by_role": PAY_PERCENTILES_BY_ROLE_SQL,
    "remote_and_engagement_by_role": REMOTE_AND_ENGAGEMENT_BY_ROLE_SQL,
}

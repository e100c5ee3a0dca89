"""Reference SQL (DuckDB dialect) for the corpus analyses.

Over views job_postings, target_roles and skill_catalog; shares the current
postings and boundary tags of ``market_sql``.
"""

from __future__ import annotations

from skillscope.operators.market_sql import CURRENT_POSTINGS_SQL, _TAGS

_BASE = f"WITH cp AS ({CURRENT_POSTINGS_SQL}), {_TAGS}"

SKILL_DEMAND_BY_DOMAIN_SQL = f"""{_BASE},
dom AS (SELECT job_domain, count(*) AS dn FROM cp WHERE lower(job_domain) <> 'not specified' GROUP BY ALL),
c AS (SELECT cp.job_domain, tg.skill, tg.ordinal, count(*) AS n FROM cp JOIN tg USING (job_id)
      WHERE lower(cp.job_domain) <> 'not specified' GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY job_domain ORDER BY n DESC, ordinal) AS rank FROM c)
SELECT k.job_domain, CAST(rank AS INTEGER) AS rank, skill, n AS n_postings, n / dn AS share
FROM k JOIN dom USING (job_domain) WHERE rank <= 10
"""

SKILL_DEMAND_BY_MONTH_SQL = f"""{_BASE},
m AS (SELECT job_id, strftime(listed_at, '%Y-%m') AS month FROM cp),
mn AS (SELECT month, count(*) AS month_postings FROM m GROUP BY month)
SELECT m.month, tg.skill, count(*) AS n_postings, any_value(mn.month_postings) AS month_postings,
       count(*) / any_value(mn.month_postings) AS share
FROM m JOIN tg USING (job_id) JOIN mn USING (month) GROUP BY m.month, tg.skill
"""

SKILL_COOCCURRENCE_SQL = f"""{_BASE},
single AS (SELECT skill, count(*) AS n FROM tg GROUP BY skill),
pairs AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both
          FROM tg a JOIN tg b ON a.job_id = b.job_id AND a.ordinal < b.ordinal GROUP BY ALL)
SELECT skill_a, skill_b, n_both, sa.n AS n_a, sb.n AS n_b, n_both / (sa.n + sb.n - n_both) AS jaccard
FROM pairs JOIN single sa ON sa.skill = skill_a JOIN single sb ON sb.skill = skill_b
"""

PAY_BY_SKILL_SQL = f"""{_BASE}
SELECT tg.skill, cp.pay_period, count(*) AS n, avg(cp.pay) AS mean_pay,
       quantile_cont(cp.pay, 0.5) AS median_pay, min(cp.pay) AS min_pay, max(cp.pay) AS max_pay
FROM cp JOIN tg USING (job_id) WHERE cp.pay IS NOT NULL GROUP BY ALL
"""

APPROX_FREQUENT_SKILLS_SQL = f"""{_BASE}
SELECT skill, CAST(count(*) AS DOUBLE) AS count_est FROM tg GROUP BY skill
HAVING count(*) >= 0.01 * (SELECT count(*) FROM cp)
"""

DUPLICATE_DESCRIPTIONS_SQL = f"""
WITH cp AS ({CURRENT_POSTINGS_SQL})
SELECT min(job_id) AS group_job_id, count(DISTINCT job_id) AS n_postings,
       count(DISTINCT company_id) AS n_companies
FROM cp WHERE description <> '' AND description <> 'Not Specified'
GROUP BY description HAVING count(DISTINCT job_id) >= 2
"""

ROLE_DEMAND_ALL_TITLES_SQL = f"""{_BASE},
r AS (SELECT DISTINCT title AS role, lower(title) AS role_key FROM cp WHERE title <> ''),
c AS (SELECT r.role, tg.skill, tg.ordinal, count(*) AS n
      FROM r JOIN cp ON contains(lower(cp.title), r.role_key) JOIN tg USING (job_id) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY n DESC, ordinal) AS rank FROM c)
SELECT role, CAST(rank AS INTEGER) AS rank, skill, n AS n_postings,
       CASE WHEN n / max(n) OVER (PARTITION BY role) >= 0.66 THEN 'High'
            WHEN n / max(n) OVER (PARTITION BY role) >= 0.33 THEN 'Medium' ELSE 'Low' END AS priority
FROM k WHERE rank <= 10
"""

REFERENCE_SQL = {
    "skill_demand_by_domain": SKILL_DEMAND_BY_DOMAIN_SQL,
    "skill_demand_by_month": SKILL_DEMAND_BY_MONTH_SQL,
    "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
    "pay_by_skill": PAY_BY_SKILL_SQL,
    "approx_frequent_skills": APPROX_FREQUENT_SKILLS_SQL,
    "duplicate_descriptions": DUPLICATE_DESCRIPTIONS_SQL,
    "role_demand_all_titles": ROLE_DEMAND_ALL_TITLES_SQL,
}

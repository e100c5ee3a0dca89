"""Reference SQL (DuckDB dialect) for the candidate jobs.

Over views named candidates, job_postings, skill_catalog and skill_aliases.
Shares the current postings and boundary tags of ``market_sql``; demand is
computed for every stripped candidate role, as the gap jobs do.
"""

from __future__ import annotations

from skillscope.operators.market_sql import CURRENT_POSTINGS_SQL, _TAGS, _strip


def _canonical(item: str) -> str:
    """Canonical name of a typed item: alias on raw, alias on compact, catalog on compact."""
    raw = f"lower({_strip(f'lower({item})')})"
    compact = f"regexp_replace({raw}, '[._-]', '', 'g')"
    return f"""coalesce(
      (SELECT skill FROM skill_aliases WHERE alias = {raw}),
      (SELECT skill FROM skill_aliases WHERE alias = {compact}),
      (SELECT arg_min(skill, ordinal) FROM skill_catalog
        WHERE regexp_replace(lower(skill), '[._-]', '', 'g') = {compact}),
      {_strip(item)})"""


PARSE_CANDIDATE_SKILLS_SQL = f"""
WITH pieces AS (
  SELECT candidate_id, {_strip('p.piece')} AS skill, p.pos
  FROM candidates, LATERAL (SELECT unnest(string_split(skills_raw, ',')) AS piece,
                                   generate_subscripts(string_split(skills_raw, ','), 1) AS pos) p
  WHERE skills_raw IS NOT NULL)
SELECT candidate_id, CAST(row_number() OVER (PARTITION BY candidate_id ORDER BY pos) AS INTEGER) AS position,
       skill
FROM pieces WHERE skill <> ''
"""

CANONICALIZE_SKILLS_SQL = f"""
WITH items AS (SELECT DISTINCT skill AS item FROM ({PARSE_CANDIDATE_SKILLS_SQL})),
c AS (SELECT item, {_canonical('item')} AS canonical FROM items)
SELECT item, canonical, canonical IN (SELECT skill FROM skill_catalog) AS in_catalog FROM c
"""

_GAP_BASE = f"""
WITH cp AS ({CURRENT_POSTINGS_SQL}), {_TAGS},
people AS (SELECT candidate_id, {_strip('role')} AS role,
                  CASE WHEN {_strip('role')} <> '' THEN lower({_strip('role')}) END AS role_key
           FROM candidates),
rk AS (SELECT DISTINCT role_key FROM people WHERE role_key IS NOT NULL),
cnt AS (SELECT rk.role_key, tg.skill, tg.ordinal, count(*) AS n
        FROM rk JOIN cp ON contains(lower(cp.title), rk.role_key) JOIN tg USING (job_id) GROUP BY ALL),
rnk AS (SELECT *, row_number() OVER (PARTITION BY role_key ORDER BY n DESC, ordinal) AS rank FROM cnt),
demand AS (SELECT role_key, rank, skill,
                  CASE WHEN n / max(n) OVER (PARTITION BY role_key) >= 0.66 THEN 3
                       WHEN n / max(n) OVER (PARTITION BY role_key) >= 0.33 THEN 2 ELSE 1 END AS w,
                  lower({_canonical('rnk.skill')}) AS key
           FROM rnk WHERE rank <= 10),
canon AS (SELECT item, lower(canonical) AS key FROM ({CANONICALIZE_SKILLS_SQL})),
held AS (SELECT DISTINCT p.candidate_id, canon.key
         FROM ({PARSE_CANDIDATE_SKILLS_SQL}) p JOIN canon ON canon.item = p.skill),
gap AS (SELECT people.candidate_id, people.role, demand.rank, demand.skill, demand.w,
               held.key IS NOT NULL AS has
        FROM people JOIN demand USING (role_key)
        LEFT JOIN held ON held.candidate_id = people.candidate_id AND held.key = demand.key),
agg AS (SELECT candidate_id, count(*) AS n_required, count(*) FILTER (WHERE has) AS n_have,
               sum(w) AS w_total, coalesce(sum(w) FILTER (WHERE has), 0) AS w_have
        FROM gap GROUP BY candidate_id),
scores AS (SELECT people.candidate_id,
                  CAST(coalesce(agg.n_required, 0) AS INTEGER) AS n_required,
                  CAST(coalesce(agg.n_have, 0) AS INTEGER) AS n_have,
                  CAST(coalesce(round_even(agg.n_have / agg.n_required * 100, 0), 0) AS INTEGER) AS match_score,
                  CAST(coalesce(round_even(agg.w_have / agg.w_total * 100, 0), 0) AS INTEGER) AS score
           FROM people LEFT JOIN agg USING (candidate_id))
"""

SKILL_GAP_SQL = _GAP_BASE + """
SELECT candidate_id, role, CAST(rank AS INTEGER) AS rank, skill,
       CASE WHEN has THEN 'have' ELSE 'missing' END AS status
FROM gap
"""

MATCH_SCORE_SQL = _GAP_BASE + """
SELECT candidate_id, n_required, n_have, match_score FROM scores
"""

READINESS_SCORE_SQL = _GAP_BASE + """
SELECT candidate_id, score,
       CASE WHEN score >= 85 THEN 'Job Ready' WHEN score >= 65 THEN 'Advanced'
            WHEN score >= 40 THEN 'Intermediate' ELSE 'Beginner' END AS level,
       CASE WHEN n_required = 0 THEN 'no_data' ELSE 'scored' END AS kind
FROM scores
"""

MOST_MISSING_SKILLS_BY_ROLE_SQL = _GAP_BASE + """,
m AS (SELECT role, skill, count(*) AS n_missing, min(rank) AS drank FROM gap WHERE NOT has GROUP BY ALL),
pr AS (SELECT role, count(*) AS n_candidates FROM people GROUP BY role)
SELECT m.role, CAST(row_number() OVER (PARTITION BY m.role ORDER BY n_missing DESC, drank) AS INTEGER) AS rank,
       skill, n_missing, n_candidates, n_missing / n_candidates AS missing_share
FROM m JOIN pr USING (role)
"""

READINESS_DISTRIBUTION_BY_ROLE_SQL = _GAP_BASE + """,
lv AS (SELECT people.role, s.score, s.match_score,
              CASE WHEN s.score >= 85 THEN 'Job Ready' WHEN s.score >= 65 THEN 'Advanced'
                   WHEN s.score >= 40 THEN 'Intermediate' ELSE 'Beginner' END AS level
       FROM scores s JOIN people USING (candidate_id))
SELECT role, level, count(*) AS n_candidates, avg(score) AS avg_readiness, avg(match_score) AS avg_match
FROM lv GROUP BY ALL
"""

UNKNOWN_CANDIDATE_SKILLS_SQL = f"""
WITH p AS ({PARSE_CANDIDATE_SKILLS_SQL}), c AS ({CANONICALIZE_SKILLS_SQL})
SELECT lower(c.canonical) AS skill_key, count(DISTINCT p.candidate_id) AS n_candidates,
       count(*) AS n_items, min(p.skill) AS example
FROM p JOIN c ON c.item = p.skill WHERE NOT c.in_catalog GROUP BY lower(c.canonical)
"""

SKILL_SUPPLY_DEMAND_SQL = _GAP_BASE + f""",
names AS (SELECT DISTINCT skill FROM skill_catalog),
nk AS (SELECT skill, lower({_canonical('names.skill')}) AS key FROM names),
sup AS (SELECT nk.skill, count(DISTINCT held.candidate_id) AS n FROM nk JOIN held USING (key) GROUP BY nk.skill),
dem AS (SELECT skill, count(*) AS n FROM tg GROUP BY skill)
SELECT names.skill, coalesce(sup.n, 0) AS n_candidates, coalesce(dem.n, 0) AS n_postings,
       coalesce(sup.n, 0) / (SELECT count(*) FROM candidates) AS candidate_share,
       coalesce(dem.n, 0) / (SELECT count(*) FROM cp) AS posting_share,
       coalesce(dem.n, 0) / (SELECT count(*) FROM cp) - coalesce(sup.n, 0) / (SELECT count(*) FROM candidates) AS gap
FROM names LEFT JOIN sup USING (skill) LEFT JOIN dem USING (skill)
"""

CANDIDATE_ROLE_FIT_SQL = _GAP_BASE + f""",
tr AS (SELECT DISTINCT {_strip('role')} AS role, lower({_strip('role')}) AS role_key
       FROM target_roles WHERE {_strip('role')} <> ''),
tc AS (SELECT tr.role, tg.skill, tg.ordinal, count(*) AS n
       FROM tr JOIN cp ON contains(lower(cp.title), tr.role_key) JOIN tg USING (job_id) GROUP BY ALL),
tk AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY n DESC, ordinal) AS rank FROM tc),
td AS (SELECT role, skill,
              CASE WHEN n / max(n) OVER (PARTITION BY role) >= 0.66 THEN 3
                   WHEN n / max(n) OVER (PARTITION BY role) >= 0.33 THEN 2 ELSE 1 END AS w,
              lower({_canonical('tk.skill')}) AS key
       FROM tk WHERE rank <= 10),
grid AS (SELECT c.candidate_id, td.role, td.w, td.key FROM candidates c, td),
fit AS (SELECT grid.candidate_id, grid.role, count(*) AS n_req, count(held.key) AS n_have,
               sum(grid.w) AS w_total, coalesce(sum(grid.w) FILTER (WHERE held.key IS NOT NULL), 0) AS w_have
        FROM grid LEFT JOIN held ON held.candidate_id = grid.candidate_id AND held.key = grid.key
        GROUP BY ALL)
SELECT candidate_id, role,
       CAST(round_even(n_have / n_req * 100, 0) AS INTEGER) AS match_score,
       CAST(round_even(w_have / w_total * 100, 0) AS INTEGER) AS readiness_score,
       CASE WHEN round_even(w_have / w_total * 100, 0) >= 85 THEN 'Job Ready'
            WHEN round_even(w_have / w_total * 100, 0) >= 65 THEN 'Advanced'
            WHEN round_even(w_have / w_total * 100, 0) >= 40 THEN 'Intermediate' ELSE 'Beginner' END
         AS readiness_level
FROM fit
"""

BEST_ROLES_FOR_CANDIDATE_SQL = f"""
WITH fit AS ({CANDIDATE_ROLE_FIT_SQL.replace(chr(10) + "WITH ", chr(10) + "WITH ", 1)}),
own AS (SELECT candidate_id, {_strip('role')} AS own FROM candidates),
r AS (SELECT fit.*, row_number() OVER (PARTITION BY candidate_id
                                        ORDER BY readiness_score DESC, match_score DESC, role) AS rank
      FROM fit)
SELECT r.candidate_id, CAST(rank AS INTEGER) AS rank, role, readiness_score, match_score,
       coalesce(role = own.own, false) AS chosen
FROM r JOIN own USING (candidate_id) WHERE rank <= 3
"""

GROUP_MISSING_BY_AREA_SQL = _GAP_BASE + """,
a AS (SELECT skill, arg_min(area, ordinal) AS area FROM skill_catalog GROUP BY skill),
m AS (SELECT gap.candidate_id, gap.rank, gap.skill, coalesce(a.area, 'Tools') AS area
      FROM gap LEFT JOIN a USING (skill) WHERE NOT gap.has)
SELECT candidate_id,
       CAST(list_position(['Frontend', 'Backend', 'Database', 'Cloud', 'Tools', 'Soft Skills'], area)
            AS INTEGER) AS area_order,
       area, list(skill ORDER BY rank) AS skills
FROM m GROUP BY candidate_id, area
"""

REFERENCE_SQL = {
    "best_roles_for_candidate": BEST_ROLES_FOR_CANDIDATE_SQL,
    "group_missing_by_area": GROUP_MISSING_BY_AREA_SQL,
    "most_missing_skills_by_role": MOST_MISSING_SKILLS_BY_ROLE_SQL,
    "readiness_distribution_by_role": READINESS_DISTRIBUTION_BY_ROLE_SQL,
    "unknown_candidate_skills": UNKNOWN_CANDIDATE_SKILLS_SQL,
    "skill_supply_demand": SKILL_SUPPLY_DEMAND_SQL,
    "candidate_role_fit": CANDIDATE_ROLE_FIT_SQL,
    "parse_candidate_skills": PARSE_CANDIDATE_SKILLS_SQL,
    "canonicalize_skills": CANONICALIZE_SKILLS_SQL,
    "skill_gap": SKILL_GAP_SQL,
    "match_score": MATCH_SCORE_SQL,
    "readiness_score": READINESS_SCORE_SQL,
}

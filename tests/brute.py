"""Plain-Python versions of the core rules, row by row, for checking the Spark jobs.

They read the Parquet tables with pandas and follow each rule literally,
without any of the distributed shortcuts (token index, title pre-aggregation,
blocking) that the library uses.
"""

from __future__ import annotations

import math
import re

import pandas as pd

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
PH = "Not Specified"
RAW = ["job_id", "title", "description", "pay_period", "work_type", "job_location", "applies",
       "remote_allowed", "views", "level", "sponsored", "compensation", "job_domain", "company_id",
       "ben_pack_id", "listed_at", "scraped_at"]
STRICT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def table(d: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{d}/{name}.parquet")


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def norm(v):
    v = PH if isnull(v) else v
    v = v.strip(WS)
    return PH if v.lower() == PH.lower() else v


def strict_pay(v):
    if isnull(v):
        return None
    s = v.replace("$", "").replace(",", "").strip(WS)
    return float(s) if STRICT.fullmatch(s) else None


def _sort_key(row):
    key = [-row["scraped_at"].value]
    for c in RAW:
        if c in ("job_id", "scraped_at"):
            continue
        v = row[c]
        if isnull(v):
            key.append((0, 0))
        elif isinstance(v, pd.Timestamp):
            key.append((1, v.value))
        else:
            key.append((1, v))
    return key


def current_postings(d: str) -> list[dict]:
    jp = table(d, "job_postings")
    best = {}
    for row in jp.to_dict("records"):
        k = _sort_key(row)
        if row["job_id"] not in best or k < best[row["job_id"]][0]:
            best[row["job_id"]] = (k, row)
    out = []
    for _, row in best.values():
        r = dict(row)
        for c in ["title", "description", "pay_period", "work_type", "job_location", "level", "job_domain"]:
            r[c] = norm(row[c])
        r["pay"] = strict_pay(row["compensation"])
        out.append(r)
    return out


def catalog_skills(d: str) -> list[tuple[str, int]]:
    cat = table(d, "skill_catalog").sort_values("ordinal")
    seen, out = set(), []
    for s, o in zip(cat.skill, cat.ordinal):
        if s not in seen:
            seen.add(s)
            out.append((s, int(o)))
    return out


def tags(text: str, skills: list[tuple[str, int]]) -> list[str]:
    low = text.lower()
    return [s for s, _ in skills
            if re.search("(?<![a-z0-9])" + re.escape(s.lower()) + "(?![a-z0-9])", low)]


def priority(ratio: float) -> str:
    return "High" if ratio >= 0.66 else "Medium" if ratio >= 0.33 else "Low"


def demand_for(role_key: str, posts: list[tuple[str, list[str]]], order: dict, top_n=10):
    cnt = {}
    for title, tg in posts:
        if role_key in title.lower():
            for s in tg:
                cnt[s] = cnt.get(s, 0) + 1
    top = sorted(cnt.items(), key=lambda kv: (-kv[1], order[kv[0]]))[:top_n]
    if not top:
        return []
    m = top[0][1]
    return [(i + 1, s, n, priority(n / m)) for i, (s, n) in enumerate(top)]


def clean_role_list(values) -> list[str]:
    out = set()
    for r in values:
        if isnull(r):
            continue
        r = r.strip(WS)
        if r:
            out.add(r)
    return sorted(out)


def canonical(item: str, aliases: dict, catalog: list[tuple[str, int]]) -> str:
    raw = item.lower().strip(WS)
    compact = re.sub(r"[._\-]", "", raw)
    if raw in aliases:
        return aliases[raw]
    if compact in aliases:
        return aliases[compact]
    for s, _ in catalog:
        if re.sub(r"[._\-]", "", s.lower()) == compact:
            return s
    return item.strip(WS)


def parse_items(raw) -> list[str]:
    if isnull(raw):
        return []
    return [p.strip(WS) for p in raw.split(",") if p.strip(WS)]


def round_half_even_pct(part: int, whole: int) -> int:
    return 0 if whole == 0 else int(round(part / whole * 100))

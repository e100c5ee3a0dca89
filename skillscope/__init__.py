"""skillscope: job-market and skill-gap analytics on Apache Spark.

The library turns a raw feed of scraped job postings and a table of candidate
skill profiles into market reports per role (pay, modes, distributions, required
skills) and gap reports per candidate (held and missing skills, match and
readiness scores, study plans). Every job is a function from DataFrames to
DataFrames, so whole tables of roles and candidates run in one Spark job.

Subpackages:
    functions  column expressions: whitespace, placeholders, pay parsing, ranking
    sources    table loading and CSV ingest/export
    operators  the DataFrame jobs (postings, skills, roles, market, gap, ...)
    plans      multi-table reports that write their detail tables
    streaming  Structured Streaming versions of the feed-maintenance jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

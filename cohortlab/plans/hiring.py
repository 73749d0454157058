"""Version-space jobs over ``candidate_examples`` and ``attribute_domains``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlab.operators import version_space as V
from cohortlab.sources.tables import load_table

ATTRIBUTES = ["discipline", "seniority", "interview", "referees", "site"]
LABEL = "label"
ID = "example_id"


def examples(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "candidate_examples")


def domains(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "attribute_domains")


def fit(spark, data_dir, with_domains: bool = True) -> V.VersionSpace:
    return V.fit_version_space(spark, examples(spark, data_dir), ATTRIBUTES, LABEL, ID,
                               positive="Yes",
                               domains=domains(spark, data_dir) if with_domains else None)


def candidate_elimination(spark, data_dir):
    return V.candidate_elimination(fit(spark, data_dir))


def specific_boundary(spark, data_dir):
    return V.specific_boundary(fit(spark, data_dir, with_domains=False))


def general_boundary(spark, data_dir):
    return V.general_boundary(fit(spark, data_dir))


def version_space_members(spark, data_dir):
    return V.members(fit(spark, data_dir))


def version_space_trace(spark, data_dir):
    return V.version_space_trace(fit(spark, data_dir))


def hypothesis_coverage(spark, data_dir):
    return V.hypothesis_coverage(examples(spark, data_dir), candidate_elimination(spark, data_dir),
                                 ATTRIBUTES, ID)


def candidate_screening(spark, data_dir):
    return V.screen_candidates(examples(spark, data_dir), candidate_elimination(spark, data_dir), ATTRIBUTES, ID, LABEL)


def hypothesis_order(spark, data_dir):
    return V.hypothesis_order(version_space_trace(spark, data_dir), ATTRIBUTES)


def prune_hypotheses(spark, data_dir):
    return V.prune_hypotheses(spark, examples(spark, data_dir), domains(spark, data_dir),
                              ATTRIBUTES, LABEL, ID)


def observed_domains(spark, data_dir):
    return V.observed_domains(examples(spark, data_dir), domains(spark, data_dir), ATTRIBUTES)


def example_domain_check(spark, data_dir):
    return V.example_domain_check(examples(spark, data_dir), domains(spark, data_dir),
                                  ATTRIBUTES, LABEL, ID)


def run_example_domain_check(spark, data_dir, quarantine_path: str) -> None:
    """Write failing examples to a quarantine table, replacing it."""
    example_domain_check(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)


# The same results stated in DuckDB SQL; the tests compare the Spark jobs with them.
_ATTRS = ATTRIBUTES
OBSERVED_DOMAINS_SQL = f"""
WITH seen AS (
  {' UNION ALL '.join(f"SELECT '{a}' AS attribute, {a} AS value FROM candidate_examples WHERE {a} IS NOT NULL" for a in _ATTRS)}),
s AS (SELECT attribute, value, count(*)::BIGINT AS examples FROM seen GROUP BY ALL),
d AS (SELECT DISTINCT attribute, value FROM attribute_domains)
SELECT coalesce(s.attribute, d.attribute) AS attribute, coalesce(s.value, d.value) AS value,
       coalesce(s.examples, 0)::BIGINT AS examples, d.value IS NOT NULL AS declared
FROM s FULL OUTER JOIN d ON s.attribute = d.attribute AND s.value = d.value"""

EXAMPLE_DOMAIN_CHECK_SQL = f"""
SELECT example_id, CASE
  WHEN {' OR '.join(f'{a} IS NULL' for a in _ATTRS)} THEN 'null attribute'
  WHEN {' OR '.join(f"{a} NOT IN (SELECT value FROM attribute_domains WHERE attribute = '{a}')" for a in _ATTRS)}
    THEN 'value outside domain'
  WHEN label IS NULL THEN 'null label' END AS reason
FROM candidate_examples
WHERE {' OR '.join(f'{a} IS NULL' for a in _ATTRS)} OR label IS NULL
   OR {' OR '.join(f"{a} NOT IN (SELECT value FROM attribute_domains WHERE attribute = '{a}')" for a in _ATTRS)}"""

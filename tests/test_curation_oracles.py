import pytest

from propspark.plans import curation_jobs as jobs
from tests.oracle import assert_same

CASES = [
    ("map_surfactant_class", jobs.MAP_SURFACTANT_CLASS_SQL, {}),
    ("drop_mixtures", jobs.DROP_MIXTURES_SQL, {}),
    ("canonical_order", jobs.CANONICAL_ORDER_SQL, {}),
    ("task_table", jobs.TASK_TABLE_ALL_SQL, {}),
    ("property_cohorts", jobs.PROPERTY_COHORTS_SQL, {}),
    ("range_violations", jobs.RANGE_VIOLATIONS_SQL, {}),
    ("duplicate_structures", jobs.DUPLICATE_STRUCTURES_SQL, {}),
    ("source_coverage", jobs.SOURCE_COVERAGE_SQL, {}),
    ("property_counts", jobs.PROPERTY_COUNTS_SQL, {}),
    ("class_shares", jobs.CLASS_SHARES_SQL, {}),
    ("surface_pressure", jobs.SURFACE_PRESSURE_SQL, {}),
    ("surface_tension", jobs.SURFACE_TENSION_SQL, {}),
    ("molecular_area", jobs.MOLECULAR_AREA_SQL, {}),
    ("concentrations", jobs.CONCENTRATIONS_SQL, {}),
    ("langmuir_constant", jobs.LANGMUIR_CONSTANT_SQL, {"log_cols": ["k_langmuir"], "rel": 1e-7}),
]


@pytest.mark.parametrize("name,sql,opts", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql, opts):
    assert_same(getattr(jobs, name)(spark, root), root, sql, **opts)

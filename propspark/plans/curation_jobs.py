"""Curation jobs over the literature table.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that persist results also take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark import presets
from propspark.functions import chemistry, classes, physics
from propspark.operators import curation, lookups, splits
from propspark.plans import common
from propspark.session import scratch_path
from propspark.sources import sinks, tables


def map_surfactant_class(spark: SparkSession, root: str) -> DataFrame:
    """Every literature row with its coarse split class and its report class."""
    lit = tables.read_literature(spark, root)
    return lit.select(
        "smiles",
        "surfactant_type",
        classes.split_class("surfactant_type").alias("type"),
        classes.report_class("surfactant_type").alias("report_type"),
    )


def drop_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Latest row per structure without mixtures; unknown classes are kept."""
    return common.non_mixtures(spark, root).select("smiles", "type", *presets.PROPERTIES)


def canonical_order(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The table of ``drop_mixtures`` ordered by type (missing last) and smiles, with each row's ``position`` from 1.

    Also written to ``{out_dir}/ordered`` (default: a new scratch folder), where
    the files in name order hold the rows in this order.
    """
    out_dir = out_dir or scratch_path(spark, "ordered")
    rows = drop_mixtures(spark, root)
    ranked = splits.rank_within(rows, [], ["type", "smiles"], "_rank")
    ordered = ranked.select((F.col("_rank") + 1).cast("bigint").alias("position"), *rows.columns)
    sinks.write_table(ordered, f"{out_dir}/ordered", sort_by=["position"])
    return spark.read.schema(ordered.schema).parquet(f"{out_dir}/ordered").orderBy("position")


def task_table(spark: SparkSession, root: str, task: str | None = "all") -> DataFrame:
    """Structures, class and targets of one modelling task, surface excess in µmol/m²."""
    return common.task_rows(spark, root, task)


def property_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The holdout cohorts: all six properties present, or CMC only."""
    df = common.non_mixtures(spark, root)
    complete = curation.missing_pattern(presets.PROPERTIES, [])
    cmc_only = curation.missing_pattern(["pcmc"], ["aw_st_cmc", "gamma_max"])
    cohort = F.when(complete, F.lit("complete")).when(cmc_only, F.lit("cmc_only"))
    return df.select("smiles", "type", cohort.alias("cohort")).where(F.col("cohort").isNotNull())


def label_masks(spark: SparkSession, root: str, task: str | None = "all") -> DataFrame:
    """Presence mask and zero-filled label vector per structure of a task."""
    spec = presets.resolve_task(task)
    df = common.task_rows(spark, root, task)
    return df.select(
        "smiles",
        F.array(*[F.col(t).isNotNull().cast("tinyint") for t in spec.targets]).alias("mask"),
        F.array(*[F.coalesce(F.col(t), F.lit(0.0)) for t in spec.targets]).alias("labels"),
    )


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct measured values that break the open physical bounds."""
    return curation.range_violations(tables.read_literature(spark, root))


def duplicate_structures(spark: SparkSession, root: str) -> DataFrame:
    """Structures entered more than once, and whether their rows disagree."""
    return curation.duplicate_structures(tables.read_literature(spark, root))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Structures with a present CMC or surface-excess value per literature source."""
    return curation.source_coverage(tables.read_literature(spark, root))


def property_counts(spark: SparkSession, root: str) -> DataFrame:
    """Structures with each property, complete, incomplete and all."""
    return curation.property_counts(common.latest_literature(spark, root))


def class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Structures per coarse class after dropping mixtures, with shares."""
    return curation.class_shares(common.non_mixtures(spark, root), "type")


def ingest_literature(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated structures column by column and flag out-of-range values.

    Writes the curated table keyed by smiles (``curated``) and its range
    violations (``quarantine``) to ``out_dir`` (default: a new scratch folder)
    and returns the written table.
    """
    lit = tables.read_literature(spark, root)
    curated = curation.merge_repeats(lit)
    out_dir = out_dir or scratch_path(spark, "literature")
    sinks.write_table(curated, f"{out_dir}/curated", sort_by=["smiles"])
    written = tables.read_declared(spark, f"{out_dir}/curated", "curated", tables.LITERATURE_SCHEMA)
    sinks.write_table(curation.range_checks(written), f"{out_dir}/quarantine")
    return written


def _with_charge(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Add the net charge of each row's structure (counterions removed)."""
    ions = lookups.lookup_as_array(tables.read_counterions(spark, root), "fragment", "_ions")
    if ions is not None:
        out = lookups.attach(df, ions)
        return out.withColumn("charge", chemistry.charge_of_kept(F.col("smiles"), F.col("_ions"))).drop("_ions")
    from propspark.operators import structures

    charges = structures.net_charges(df.select("smiles").distinct(), tables.read_counterions(spark, root))
    return df.join(charges.select("smiles", "charge"), "smiles", "left")


def derive_missing_properties(spark: SparkSession, root: str) -> DataFrame:
    """Fill derivable gaps from measured values and record each value's origin."""
    latest = _with_charge(spark, root, common.latest_literature(spark, root))
    filled = curation.derive_missing_properties(latest, "charge")
    cols = ["aw_st_cmc", "area_min", "pi_cmc", "pc20"]
    return filled.select("smiles", *cols, *[f"{c}_origin" for c in cols])


def surface_pressure(spark: SparkSession, root: str) -> DataFrame:
    lit = tables.read_literature(spark, root)
    return lit.select("smiles", "temp_celsius", "aw_st_cmc", physics.surface_pressure("aw_st_cmc", "temp_celsius").alias("pi_calc"))


def surface_tension(spark: SparkSession, root: str) -> DataFrame:
    lit = tables.read_literature(spark, root)
    return lit.select("smiles", "temp_celsius", "pi_cmc", physics.surface_tension("pi_cmc", "temp_celsius").alias("st_calc"))


def molecular_area(spark: SparkSession, root: str) -> DataFrame:
    lit = tables.read_literature(spark, root)
    return lit.select("smiles", "gamma_max", physics.molecular_area("gamma_max").alias("area_calc"))


def pc20_from_isotherm(spark: SparkSession, root: str) -> DataFrame:
    lit = _with_charge(spark, root, tables.read_literature(spark, root))
    pc20 = physics.adsorption_efficiency("aw_st_cmc", "gamma_max", "pcmc", "temp_celsius", "charge")
    return lit.select("smiles", pc20.alias("pc20_calc"))


def property_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Measured values beside what the structure's other measured values imply; ratios far from 1 hint at unit errors."""
    latest = _with_charge(spark, root, common.latest_literature(spark, root))
    implied = {
        "pi_cmc": physics.surface_pressure("aw_st_cmc", "temp_celsius"),
        "area_min": physics.molecular_area("gamma_max"),
        "pc20": physics.adsorption_efficiency("aw_st_cmc", "gamma_max", "pcmc", "temp_celsius", "charge"),
    }
    pairs = [F.struct(F.lit(p).alias("property"), F.col(p).alias("measured"), c.alias("implied")) for p, c in implied.items()]
    long = latest.select("smiles", F.inline(F.array(*pairs))).where("measured is not null and implied is not null")
    return long.withColumn("ratio", F.try_divide("measured", "implied"))


def langmuir_constant(spark: SparkSession, root: str) -> DataFrame:
    lit = tables.read_literature(spark, root)
    k = physics.langmuir_constant("aw_st_cmc", "gamma_max", physics.from_neglog("pcmc"), "temp_celsius")
    return lit.select("smiles", k.alias("k_langmuir"))


def concentrations(spark: SparkSession, root: str, base: float = 10.0) -> DataFrame:
    """Molar CMC and C20 from their negative logs, and pCMC recovered from the CMC."""
    lit = tables.read_literature(spark, root)
    cmc = physics.from_neglog("pcmc", base)
    return lit.select(
        "smiles",
        cmc.alias("cmc"),
        physics.from_neglog("pc20", base).alias("c20"),
        physics.log_scale(cmc, negate=True, base=base).alias("pcmc_back"),
    )


# Reference SQL (DuckDB, over views named after the tables) stating what the
# jobs above return; the tests compare each job with its statement.

# Literature with NaN read as null.
LITERATURE_CLEAN_SQL = """
clean AS (
  SELECT smiles, surfactant_type,
         CASE WHEN isnan(temp_celsius) THEN NULL ELSE temp_celsius END AS temp_celsius,
         CASE WHEN isnan(pcmc) THEN NULL ELSE pcmc END AS pcmc,
         CASE WHEN isnan(aw_st_cmc) THEN NULL ELSE aw_st_cmc END AS aw_st_cmc,
         CASE WHEN isnan(gamma_max) THEN NULL ELSE gamma_max END AS gamma_max,
         CASE WHEN isnan(area_min) THEN NULL ELSE area_min END AS area_min,
         CASE WHEN isnan(pi_cmc) THEN NULL ELSE pi_cmc END AS pi_cmc,
         CASE WHEN isnan(pc20) THEN NULL ELSE pc20 END AS pc20,
         ref_cmc, ref_gamma_max, entered_at
  FROM literature)"""

# Latest-entered row per structure, ties to the row sorting first (nulls last).
LATEST_LITERATURE_SQL = LITERATURE_CLEAN_SQL + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY smiles ORDER BY entered_at DESC,
      surfactant_type ASC NULLS LAST, temp_celsius ASC NULLS LAST, pcmc ASC NULLS LAST,
      aw_st_cmc ASC NULLS LAST, gamma_max ASC NULLS LAST, area_min ASC NULLS LAST,
      pi_cmc ASC NULLS LAST, pc20 ASC NULLS LAST, ref_cmc ASC NULLS LAST,
      ref_gamma_max ASC NULLS LAST) AS rn
    FROM clean) WHERE rn = 1),
typed AS (
  SELECT *, CASE surfactant_type
      WHEN 'gemini anionic' THEN 'anionic' WHEN 'gemini zwitterionic' THEN 'zwitterionic'
      WHEN 'cationic' THEN 'cationic' WHEN 'gemini cationic' THEN 'gemini cationic'
      WHEN 'anionic' THEN 'anionic' WHEN 'zwitterionic' THEN 'zwitterionic'
      WHEN 'non-ionic' THEN 'non-ionic' WHEN 'sugar-based non-ionic' THEN 'sugar-based non-ionic'
      WHEN 'mixture' THEN 'mixture' END AS type
  FROM latest),
kept AS (SELECT * FROM typed WHERE type IS DISTINCT FROM 'mixture')"""

MAP_SURFACTANT_CLASS_SQL = """
SELECT smiles, surfactant_type,
  CASE surfactant_type
    WHEN 'gemini anionic' THEN 'anionic' WHEN 'gemini zwitterionic' THEN 'zwitterionic'
    WHEN 'cationic' THEN 'cationic' WHEN 'gemini cationic' THEN 'gemini cationic'
    WHEN 'anionic' THEN 'anionic' WHEN 'zwitterionic' THEN 'zwitterionic'
    WHEN 'non-ionic' THEN 'non-ionic' WHEN 'sugar-based non-ionic' THEN 'sugar-based non-ionic'
    WHEN 'mixture' THEN 'mixture' END AS type,
  CASE surfactant_type
    WHEN 'anionic' THEN 'anionic' WHEN 'gemini anionic' THEN 'anionic'
    WHEN 'zwitterionic' THEN 'zwitterionic' WHEN 'gemini zwitterionic' THEN 'zwitterionic'
    WHEN 'non-ionic' THEN 'non-ionic' WHEN 'sugar-based non-ionic' THEN 'non-ionic'
    WHEN 'cationic' THEN 'cationic' WHEN 'gemini cationic' THEN 'gemini cationic' END AS report_type
FROM literature"""

DROP_MIXTURES_SQL = "WITH " + LATEST_LITERATURE_SQL + """
SELECT smiles, type, pcmc, aw_st_cmc, gamma_max, area_min, pi_cmc, pc20 FROM kept"""

CANONICAL_ORDER_SQL = "WITH " + LATEST_LITERATURE_SQL + """
SELECT row_number() OVER (ORDER BY type ASC NULLS LAST, smiles)::BIGINT AS position,
       smiles, type, pcmc, aw_st_cmc, gamma_max, area_min, pi_cmc, pc20 FROM kept"""

TASK_TABLE_ALL_SQL = "WITH " + LATEST_LITERATURE_SQL + """
SELECT smiles, type, pcmc, aw_st_cmc, gamma_max * 1e6 AS gamma_max, area_min, pi_cmc, pc20 FROM kept"""

PROPERTY_COHORTS_SQL = "WITH " + LATEST_LITERATURE_SQL + """
SELECT smiles, type,
  CASE WHEN pcmc IS NOT NULL AND aw_st_cmc IS NOT NULL AND gamma_max IS NOT NULL AND area_min IS NOT NULL
            AND pi_cmc IS NOT NULL AND pc20 IS NOT NULL THEN 'complete'
       WHEN pcmc IS NOT NULL AND aw_st_cmc IS NULL AND gamma_max IS NULL THEN 'cmc_only' END AS cohort
FROM kept
WHERE (pcmc IS NOT NULL AND aw_st_cmc IS NOT NULL AND gamma_max IS NOT NULL AND area_min IS NOT NULL
       AND pi_cmc IS NOT NULL AND pc20 IS NOT NULL)
   OR (pcmc IS NOT NULL AND aw_st_cmc IS NULL AND gamma_max IS NULL)"""

RANGE_VIOLATIONS_SQL = "WITH " + LITERATURE_CLEAN_SQL + """
SELECT DISTINCT smiles, rule, value FROM (
  SELECT smiles, 'pi_cmc' AS rule, pi_cmc AS value FROM clean WHERE pi_cmc IS NOT NULL AND NOT (pi_cmc > 0e0 AND pi_cmc < 100e0)
  UNION ALL
  SELECT smiles, 'area_min', area_min FROM clean WHERE area_min IS NOT NULL AND NOT (area_min > 0.001e0 AND area_min < 10e0)
  UNION ALL
  SELECT smiles, 'pc20', pc20 FROM clean WHERE pc20 IS NOT NULL AND NOT (pc20 > 0e0 AND pc20 < 10e0))"""

DUPLICATE_STRUCTURES_SQL = "WITH " + LITERATURE_CLEAN_SQL + """,
d AS (SELECT DISTINCT * FROM clean)
SELECT c.smiles, c.n_rows, d2.n_distinct, c.conflicting FROM (
  SELECT smiles, count(*)::BIGINT AS n_rows,
    (count(DISTINCT surfactant_type) > 1 OR count(DISTINCT pcmc) > 1 OR count(DISTINCT aw_st_cmc) > 1
     OR count(DISTINCT gamma_max) > 1 OR count(DISTINCT area_min) > 1 OR count(DISTINCT pi_cmc) > 1
     OR count(DISTINCT pc20) > 1) AS conflicting
  FROM clean GROUP BY smiles HAVING count(*) >= 2) c
JOIN (SELECT smiles, count(*)::BIGINT AS n_distinct FROM d GROUP BY smiles) d2 USING (smiles)"""

SOURCE_COVERAGE_SQL = "WITH " + LITERATURE_CLEAN_SQL + """,
s AS (SELECT ref_cmc AS source FROM clean WHERE ref_cmc IS NOT NULL
      UNION SELECT ref_gamma_max FROM clean WHERE ref_gamma_max IS NOT NULL)
SELECT s.source,
  (SELECT count(DISTINCT smiles) FROM clean c WHERE c.ref_cmc = s.source AND c.pcmc IS NOT NULL)::BIGINT AS n_cmc,
  (SELECT count(DISTINCT smiles) FROM clean c WHERE c.ref_gamma_max = s.source AND c.gamma_max IS NOT NULL)::BIGINT AS n_gamma
FROM s"""

PROPERTY_COUNTS_SQL = "WITH " + LATEST_LITERATURE_SQL + """,
f AS (SELECT *, (pcmc IS NOT NULL AND aw_st_cmc IS NOT NULL AND gamma_max IS NOT NULL
                 AND area_min IS NOT NULL AND pi_cmc IS NOT NULL AND pc20 IS NOT NULL) AS complete FROM latest)
SELECT 'pcmc' AS measure, count(pcmc)::BIGINT AS n FROM f
UNION ALL SELECT 'aw_st_cmc', count(aw_st_cmc) FROM f
UNION ALL SELECT 'gamma_max', count(gamma_max) FROM f
UNION ALL SELECT 'area_min', count(area_min) FROM f
UNION ALL SELECT 'pi_cmc', count(pi_cmc) FROM f
UNION ALL SELECT 'pc20', count(pc20) FROM f
UNION ALL SELECT 'complete', count(*) FILTER (WHERE complete) FROM f
UNION ALL SELECT 'incomplete', count(*) FILTER (WHERE NOT complete) FROM f
UNION ALL SELECT 'structures', count(*) FROM f"""

CLASS_SHARES_SQL = "WITH " + LATEST_LITERATURE_SQL + """
SELECT type, count(*)::BIGINT AS n, round_even(count(*) / sum(count(*)) OVER (), 2) AS share
FROM kept GROUP BY type"""

SURFACE_PRESSURE_SQL = "WITH " + LITERATURE_CLEAN_SQL + """
SELECT smiles, temp_celsius, aw_st_cmc,
  CASE round_even(temp_celsius, 0) WHEN 20 THEN 72.75e0 WHEN 25 THEN 71.97e0 WHEN 30 THEN 71.18e0 END - aw_st_cmc AS pi_calc
FROM clean"""

SURFACE_TENSION_SQL = "WITH " + LITERATURE_CLEAN_SQL + """
SELECT smiles, temp_celsius, pi_cmc,
  CASE round_even(temp_celsius, 0) WHEN 20 THEN 72.75e0 WHEN 25 THEN 71.97e0 WHEN 30 THEN 71.18e0 END - pi_cmc AS st_calc
FROM clean"""

MOLECULAR_AREA_SQL = "WITH " + LITERATURE_CLEAN_SQL + """
SELECT smiles, gamma_max, CASE WHEN gamma_max <> 0 THEN 1e18 / (6.02214076e23 * gamma_max) END AS area_calc FROM clean"""

CONCENTRATIONS_SQL = "WITH " + LITERATURE_CLEAN_SQL + """
SELECT smiles, pow(10e0, -pcmc) AS cmc, pow(10e0, -pc20) AS c20,
  CASE WHEN pow(10e0, -pcmc) > 0 THEN -log10(pow(10e0, -pcmc)) END AS pcmc_back FROM clean"""

LANGMUIR_CONSTANT_SQL = "WITH " + LITERATURE_CLEAN_SQL + """,
x AS (SELECT smiles, pcmc, ((72e0 - aw_st_cmc) / 1000e0) / (8.31446261815324e0 * (temp_celsius + 273.15e0) * gamma_max) AS x
      FROM clean)
SELECT smiles, CASE WHEN x < 700 THEN (exp(x) - 1) / pow(10e0, -pcmc) END AS k_langmuir FROM x"""

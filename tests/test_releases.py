"""Correction logs read from lines, change reports and published files, on rows built here."""

from datetime import datetime

from pyspark.sql import functions as F

from propspark import presets
from propspark.operators import correction_lines, revisions
from propspark.plans import curation_jobs, release_jobs, revision_jobs
from propspark.sources import sinks, tables

HEADER = "revision_id,smiles,action,field,value,text,ref,revised_at"


def test_correction_lines(spark):
    # Made up, with deliberately broken lines.
    lines = [
        HEADER,
        '7,"C\\C,""x""",set,pCMC,-1.5e-2,, r ,2025-02-28T04:24:24Z',
        '"7","C\\C,""x""",set,pCMC,-0.015,"", r ,2025-02-28T04:24:24Z',
        "",
        "8,CC,set,pCMC,1,,r",
        "9999999999999999999,CC,set,pCMC,1,,r,2025-02-28T04:24:24Z",
        "9,,set,pCMC,1,,r,2025-02-28T04:24:24Z",
        '10,CC,"",pCMC,1,,r,2025-02-28T04:24:24Z',
        "11,CC,set,pCMC,NaN,,r,2025-02-28T04:24:24Z",
        "12,CC,set,pCMC,1,,r,2025-02-30T04:24:24Z",
        '13,"CC,set,pCMC,1,,r,2025-02-28T04:24:24Z',
        None,
    ]
    df = spark.createDataFrame([("a.csv", i + 1, t) for i, t in enumerate(lines)], "path string, line_no bigint, line string")
    rows, rejected = correction_lines.parse(df)
    assert [tuple(r) for r in rows.collect()] == [(7, 'C\\C,"x"', "set", "pCMC", -0.015, None, " r ", datetime(2025, 2, 28, 4, 24, 24))]
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == {
        5: "not 8 fields",
        6: "revision_id is not a 64-bit integer",
        7: "no smiles",
        8: "no action",
        9: "value is not a number",
        10: "revised_at is not a UTC time",
        11: "not 8 fields",
    }


def _literature(spark, rows):
    filled = [{f.name: r.get(f.name) for f in tables.LITERATURE_SCHEMA.fields} for r in rows]
    return spark.createDataFrame([tuple(r.values()) for r in filled], tables.LITERATURE_SCHEMA)


def test_changes_between_tables(spark):
    old = _literature(spark, [{"smiles": "a", "pcmc": 1.0}, {"smiles": "b"}, {"smiles": "c", "ref_cmc": "x", "entered_at": datetime(2020, 1, 1)}])
    new = _literature(spark, [{"smiles": "a", "pcmc": 2.0, "pc20": 3.0}, {"smiles": "B"}, {"smiles": "c", "ref_cmc": None}])
    assert {tuple(r) for r in release_jobs.table_changes(old, new).collect()} == {
        ("a", "changed", "pcmc", 1.0, 2.0, None, None),
        ("a", "changed", "pc20", None, 3.0, None, None),
        ("b", "removed", None, None, None, None, None),
        ("B", "added", None, None, None, None, None),
        ("c", "changed", "ref_cmc", None, None, "x", None),
    }


def test_csv_files_keep_every_value(spark, tmp_path):
    texts = [" C ", 'a"b', '"q"', "a,b", "C\\C=C\\", "\\", "é", "\t", "C\nC", "\n", "", None]
    df = spark.createDataFrame([(t, v) for t in texts for v in (0.1 + 0.2, 1e-300, None)], "smiles string, pcmc double")
    sinks.write_property_csv(df, str(tmp_path / "t"), presets.FILE_COLUMNS)
    back = tables.read_property_csv(spark, str(tmp_path / "t"), df.schema)
    key = lambda r: (r[0] or "", r[0] is None, r[1] or 0)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, df.collect()), key=key)


def test_ordered_files(spark, root, tmp_path):
    rows = curation_jobs.canonical_order(spark, root, str(tmp_path)).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    names = sorted(p for p in (tmp_path / "ordered").iterdir() if p.name.startswith("part"))
    stored = [r["position"] for p in names for r in spark.read.parquet(str(p)).collect()]
    assert stored == [r["position"] for r in rows]


def test_consistency_ratio(spark, root):
    rows = curation_jobs.property_consistency(spark, root)
    assert rows.where(F.abs(F.col("ratio") * F.col("implied") - F.col("measured")) > 1e-9).isEmpty()
    areas = rows.where("property = 'area_min'").agg(F.median("ratio")).first()[0]
    assert 0.8 < areas < 1.25


def test_restructured_keys_are_replayed_in_order_with_exact_ids(spark):
    day = lambda n: datetime(2025, 1, n)
    row = lambda smiles, pcmc, gamma: (smiles, "anionic", 25.0, pcmc, None, gamma, None, None, None, "a", None, day(1))
    curated = spark.createDataFrame([row("C", 1.0, None), row("CC", None, 2.0), row("N", 3.0, None), row("O", 4.0, None)], tables.LITERATURE_SCHEMA)
    big = 2**60 + 1
    log = [
        (big, "C", "set", "pCMC", 9.0, None, None, day(5)),
        (1, "C", "restructure", None, None, "CC", None, day(4)),
        (2, "CC", "set", "Pi_CMC", 7.0, None, None, day(6)),
        (3, "N", "restructure", None, None, "NN", None, day(3)),
        (4, "NN", "clear", "pCMC", None, None, None, day(2)),
    ]
    log = spark.createDataFrame(log, tables.REVISIONS_SCHEMA)
    revised, rejected = revisions.apply_revisions(curated, log)
    assert sorted((r.smiles, r.pcmc, r.gamma_max, r.pi_cmc) for r in revised.collect()) == [("CC", 1.0, 2.0, 7.0), ("NN", 3.0, None, None), ("O", 4.0, None, None)]
    assert sorted((r.revision_id, r.reason) for r in rejected.collect()) == [(4, "no such structure"), (big, "no such structure")]


def test_changes_of_plain_keys_join_the_table_once(spark):
    curated = _literature(spark, [{"smiles": "C", "pcmc": 1.0}, {"smiles": "N", "pcmc": 2.0}])
    log = spark.createDataFrame([(1, "C", "set", "pCMC", 9.0, None, None, datetime(2025, 1, 1)), (2, "N", "retract", None, None, None, None, datetime(2025, 1, 2))], tables.REVISIONS_SCHEMA)
    revised, _ = revisions.apply_revisions(curated, log)
    assert [(r.smiles, r.pcmc) for r in revised.collect()] == [("C", 9.0)]
    # The other three joins are within the log.
    assert revised._jdf.queryExecution().analyzed().toString().count("Join ") == 4


def test_corrections_start_from_the_given_table(spark, root, tmp_path):
    curated = _literature(spark, [{"smiles": "not in the files", "pcmc": 1.0, "entered_at": datetime(2020, 1, 1)}])
    revised = revision_jobs.apply_revisions(spark, root, str(tmp_path), curated=curated)
    assert [(r.smiles, r.pcmc) for r in revised.collect()] == [("not in the files", 1.0)]

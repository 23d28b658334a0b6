"""Regression models against plain solutions, and the jobs that train on the literature table."""

import numpy as np
import pyarrow as pa
import pytest
from propspark.operators import  molecules, structures
from propspark.plans import common
from propspark.sources import sinks

WIDTH, FOLDS = 30, 3


@pytest.fixture(scope="module")
def bit_rows():
    rng = np.random.default_rng(4)
    x = (rng.random((400, WIDTH)) < 0.3).astype(float)
    y = x @ rng.normal(size=WIDTH) + 5 + rng.normal(size=len(x))
    fold = np.arange(len(x)) % (FOLDS + 1) - 1  # -1 stands for no fold: it trains every model
    return x, y, fold


def frame(spark, x, y, fold):
    rows = [(f"k{i}", np.flatnonzero(r).tolist(), None if i % 50 == 7 else float(v), None if f < 0 else int(f)) for i, (r, v, f) in enumerate(zip(x, y, fold))]
    return spark.createDataFrame(rows, "smiles string, bits array<int>, y double, fold int")


def batch(spark, smiles):
    rows = structures.with_atom_vectors(molecules.read_structures(spark.createDataFrame([(s,) for s in smiles], "smiles string")))
    return rows.orderBy("smiles").toArrow().combine_chunks().to_batches()[0]


def test_feature_tables_replace_only_the_partitions_they_write(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "v int, split string, fold int")
    sinks.write_feature_table(rows((1, "tr_va", 0), (2, "tr_va", 1), (3, "test", None)), str(tmp_path / "t"))
    sinks.write_feature_table(rows((4, "tr_va", 1)), str(tmp_path / "t"))
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()} == {(1, "tr_va", 0), (4, "tr_va", 1), (3, "test", None)}


def test_task_rows_keep_columns_of_the_same_row(spark, root):
    kept = common.task_rows(spark, root, "pcmc", ("ref_gamma_max", "ref_cmc")).select("smiles", "ref_gamma_max", "ref_cmc")
    latest = common.latest_literature(spark, root).select("smiles", "ref_gamma_max", "ref_cmc")
    assert kept.count() and kept.exceptAll(latest).isEmpty()

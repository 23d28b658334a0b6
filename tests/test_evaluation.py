"""Reshaping of fold predictions, metrics and charges against plain answers."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from propspark.operators import evaluation, stats, structures


def test_fold_predictions_survive_the_way_to_columns_and_back(spark):
    rows = [(s, p, f, None if (s, f) == ("a", 1) else i / 7) for i, (s, p, f) in enumerate((s, p, f) for s in "ab" for p in ("pcmc", "pc20") for f in range(3))]
    long_preds = spark.createDataFrame(rows, "smiles string, property string, fold int, pred double")
    wide = evaluation.folds_to_columns(long_preds, ["smiles"], ["pcmc", "pc20"], 3)
    assert wide.columns == ["smiles", *(f"{p}_fold{f}" for p in ("pcmc", "pc20") for f in range(3))] and wide.count() == 2
    back = evaluation.columns_to_folds(wide, ["smiles"], ["pcmc", "pc20"], 3)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(AnalysisException):
        evaluation.columns_to_folds(wide.drop("pcmc_fold2"), ["smiles"], ["pcmc", "pc20"], 3)


def test_metrics_equal_numpy(spark):
    rng = np.random.default_rng(6)
    y, p = rng.normal(size=50), rng.normal(size=50)
    rows = [("many", float(a), float(b)) for a, b in zip(y, p)] + [("many", None, 1.0), ("same", 2.0, 2.0), ("same", 2.0, 3.0), ("one", 1.0, 2.0)]
    got = {r["g"]: r for r in stats.regression_metrics(spark.createDataFrame(rows, "g string, y double, p double"), "y", "p", ["g"]).collect()}
    many = got["many"]
    assert many["n"] == 50 and np.isclose(many["mae"], np.abs(p - y).mean()) and np.isclose(many["rmse"], np.sqrt(((p - y) ** 2).mean()))
    assert np.isclose(many["r2"], 1 - ((p - y) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert got["same"]["r2"] == 0 and got["one"]["r2"] is None


def test_charges_without_counterions(spark):
    smiles = {"CC[N+](C)(C)C.[Br-]": (1, "cationic"), "CCOS(=O)(=O)[O-].[Na+]": (-1, "anionic"), "C[N+](C)(C)CC(=O)[O-]": (0, "zwitterionic"), "CCO": (0, "non-ionic"), "[O-]CC[O-].[Na+].[Na+]": (-2, "gemini anionic")}
    ions = spark.createDataFrame([("[Na+]",), ("[Br-]",)], "fragment string")
    rows = spark.createDataFrame([(s,) for s in smiles], "smiles string")
    assert {r["smiles"]: (r["charge"], r["charge_class"]) for r in structures.net_charges(rows, ions).collect()} == smiles
    stripped = structures.strip_counterions(rows, ions).where(F.col("smiles").startswith("[O-]")).first()
    assert (stripped["stripped"], stripped["n_removed"]) == ("[O-]CC[O-]", 2)

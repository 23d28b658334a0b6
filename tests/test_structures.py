"""Structure parsing and fingerprints against hand-worked and brute-force answers on small strings built here."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propspark.operators import molecules, structures


def _read(spark, smiles):
    return molecules.read_structures(spark.createDataFrame([(s,) for s in smiles], "smiles string"))


def _atoms(spark, smiles):
    read = _read(spark, smiles)
    return structures.atom_table(read), read.where("reason is not null")


def _bonds(spark, smiles):
    rows = structures.bond_table(_read(spark, smiles)).collect()
    out = {}
    for r in rows:
        out.setdefault(r.smiles, set()).add((r.src, r.dst, r.bond_order, r.in_ring))
    return out


def test_chain_branch_and_charges(spark):
    atoms, rejected = _atoms(spark, ["CC(=O)[O-].[Na+]"])
    got = sorted((r.atom, r.symbol, r.charge, r.aromatic, r.fragment) for r in atoms.collect())
    assert got == [
        (0, "C", 0, False, 0),
        (1, "C", 0, False, 0),
        (2, "O", 0, False, 0),
        (3, "O", -1, False, 0),
        (4, "Na", 1, False, 1),
    ]
    assert rejected.count() == 0


def test_bonds_branches_and_rings(spark):
    bonds = _bonds(spark, ["CC(=O)O", "C1CCCCC1", "c1ccccc1", "C=1CCCC=1", "c1ccc2ccccc2c1"])
    assert bonds["CC(=O)O"] == {(0, 1, "single", False), (1, 2, "double", False), (1, 3, "single", False)}
    ring6 = {(i, i + 1) for i in range(5)} | {(0, 5)}
    assert {(s, d) for s, d, _, _ in bonds["C1CCCCC1"]} == ring6
    assert all(o == "single" and r for _, _, o, r in bonds["C1CCCCC1"])
    assert all(o == "aromatic" and r for _, _, o, r in bonds["c1ccccc1"])
    assert (0, 4, "double", True) in bonds["C=1CCCC=1"]
    # naphthalene: 11 bonds, all in rings, the fusion bond included
    assert len(bonds["c1ccc2ccccc2c1"]) == 11
    assert all(r for *_, r in bonds["c1ccc2ccccc2c1"])


def test_malformed_strings_are_rejected(spark):
    # made-up broken strings: unclosed ring, unbalanced branch, unknown token
    atoms, rejected = _atoms(spark, ["C1CC", "CC(C", "C?C", "CCO"])
    bad = {r.smiles for r in rejected.collect()}
    assert {"C1CC", "CC(C", "C?C"} <= bad
    assert "CCO" not in bad
    assert {r.smiles for r in atoms.collect()} == {"CCO"}


def test_repeated_structures_parse_once(spark):
    atoms, _ = _atoms(spark, ["CCO", "CCO", "CCO"])
    assert atoms.count() == 3


def test_edge_list_counts(spark):
    edges = structures.edge_list(_read(spark, ["CCO", "c1ccccc1"]))
    counts = {r.smiles: r.n for r in edges.groupBy("smiles").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"CCO": 2 * 2 + 3, "c1ccccc1": 2 * 6 + 6}
    widths = {r.w for r in edges.select(F.size("features").alias("w")).distinct().collect()}
    assert widths == {11}


def test_atom_features_of_ethanol_and_ammonium(spark):
    got = {(r.smiles, r.atom): r.features for r in structures.atom_features(_read(spark, ["CCO", "C[NH3+]"])).collect()}
    # element (16), degree (6), charge, radicals, hybridisation (6), aromatic, hydrogens (5), stereo (3)
    slots = lambda v: ([i for i in range(22) if v[i]], v[22], [i - 31 for i in range(31, 36) if v[i]])
    assert {k: slots(v) for k, v in got.items()} == {
        ("CCO", 0): ([1, 17], 0, [3]), ("CCO", 1): ([1, 18], 0, [2]), ("CCO", 2): ([3, 17], 0, [1]),
        ("C[NH3+]", 0): ([1, 17], 0, [3]), ("C[NH3+]", 1): ([2, 17], 1, [3]),
    }
    assert {len(v) for v in got.values()} == {39}


def test_crowded_atoms_leave_no_features(spark):
    read = _read(spark, ["FS(F)(F)(F)(F)F", "CCO"])
    assert {r.smiles for r in structures.atom_features(read).collect()} == {"CCO"}


@pytest.mark.parametrize("seed", range(5))
def test_ring_bonds_are_those_whose_loss_keeps_the_ends_joined(seed):
    rng = random.Random(seed)
    n = 9
    bonds = rng.sample(list(itertools.combinations(range(n), 2)), 11)

    def joined(a, b, left):
        seen, todo = {a}, [a]
        while todo:
            v = todo.pop()
            new = {y if x == v else x for x, y in left if v in (x, y)} - seen
            seen |= new
            todo += new
        return b in seen

    assert molecules._on_cycles(n, bonds) == [joined(a, b, [e for e in bonds if e != (a, b)]) for a, b in bonds]


def test_descriptors(spark, root):
    from propspark.sources import tables

    desc = structures.structure_descriptors(_read(spark, ["CCO", "c1ccccc1.[Na+]", "[Xx]C"]), tables.read_elements(spark, root))
    got = {r.smiles: r for r in desc.collect()}
    assert (got["CCO"].n_carbon, got["CCO"].n_hetero, got["CCO"].n_aromatic) == (2, 1, 0)
    assert (got["c1ccccc1.[Na+]"].n_aromatic, got["c1ccccc1.[Na+]"].n_fragments, got["c1ccccc1.[Na+]"].n_rings) == (6, 2, 1)
    assert abs(got["CCO"].heavy_mass - (2 * 12.011 + 15.999)) < 0.05
    assert got["[Xx]C"].heavy_mass is None


# The same molecules, written from different ends.
SPELLINGS = [("CCO", "OCC"), ("CC(=O)OCCN", "NCCOC(C)=O"), ("c1ccccc1CC2CC2", "C1CC1Cc2ccccc2"), ("CC(C)(C)S", "SC(C)(C)C")]


def test_each_distinct_token_is_described_once(monkeypatch):
    seen = []
    describe = molecules._describe
    monkeypatch.setattr(molecules, "_describe", lambda token: seen.append(token) or describe(token))
    reasons, atoms, _ = molecules.parse(["CC(=O)[O-]" * 40] * 50)
    assert sorted(seen) == ["(", ")", "=", "C", "O", "[O-]"]
    assert reasons.null_count == 50 and set(atoms.value_lengths().to_pylist()) == {160}


def test_rings_over_dots_and_repeated_labels():
    texts = [".C", "C1.C1", "C12.C12C", "C12CC.C1CC2", "C1C1", "C=1CC-1", "C((C)O)C", "C(.N)O", "C1CC1C1CC1", "C1", "C)(", "C(", "C x"]
    reasons, atoms, bonds = (column.to_pylist() for column in molecules.parse(texts))
    assert reasons == [None] * 9 + ["unclosed ring", "unbalanced parentheses", "unbalanced parentheses", "invalid character"]
    assert [a["fragment"] for a in atoms[0] + atoms[7]] == [1, 0, 1, 1]
    joined = [[(b["src"], b["dst"], b["bond_order"], b["in_ring"]) for b in row] for row in bonds]
    single = lambda ring, *pairs: [(a, b, "single", ring) for a, b in pairs]
    assert joined[1] == single(False, (0, 1))
    assert joined[2] == single(False, (0, 1), (1, 2))
    assert joined[3] == [*single(False, (0, 1), (1, 2)), *single(True, (0, 3), (3, 4), (4, 5), (0, 5))]
    assert joined[4] == single(False, (0, 1))
    assert joined[5] == [*single(True, (0, 1), (1, 2)), (0, 2, "double", True)]
    assert joined[6] == single(False, (0, 1), (0, 2), (0, 3))
    assert joined[7] == single(False, (0, 2))
    assert joined[8] == [*single(True, (0, 1), (1, 2), (0, 2)), *single(False, (2, 3)), *single(True, (3, 4), (4, 5), (3, 5))]


def test_atom_vectors_are_built_in_generated_code(spark):
    plan = structures.atom_features(_read(spark, ["CCO"]))._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan


def test_tokens_are_cut_as_written():
    # Made-up strings, some malformed: brackets, two-letter symbols and labels at the ends of texts.
    texts = ["CCl", "C", "l", "B", "r", "[Br]rBr", "%12%1", "2%123", "[a[b]c]", "é[é\n]", "", "]["]
    owner, tokens = molecules._tokens(pa.array(texts))
    found = [[t for t, i in zip(tokens.to_pylist(), owner) if i == n] for n in range(len(texts))]
    assert found == [re.findall(r"\[[^\[\]]*\]|Br|Cl|%[0-9]{2}|.", text, re.DOTALL) for text in texts]


def _check_one_pass(spark, make):
    # "C(" is malformed; the other strings hold rings, branches and fragments.
    smiles = ["C1CC1CC2CC2", "CC(C)(C)O", "c1ccc2ccccc2c1.[Na+]", "C", "C("]
    got = make(spark.createDataFrame([(s,) for s in smiles * 2], "smiles string"))
    assert got._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted(got.collect()) == sorted(make(_read(spark, smiles).where("reason is null").drop("reason")).collect())


def test_descriptors_read_strings_in_the_same_task(spark, root):
    from propspark.sources import tables

    _check_one_pass(spark, lambda rows: structures.structure_descriptors(rows, tables.read_elements(spark, root)))


def test_graph_sizes_read_strings_in_the_same_task(spark):
    _check_one_pass(spark, structures.graph_sizes)


def test_malformed_strings_are_found_without_reading_atoms(monkeypatch):
    monkeypatch.setattr(molecules, "_atoms_before", None)
    texts = ["CC", "C1", "C)(", "C x"]
    found = list(molecules.rejected(iter([pa.record_batch([pa.array(texts)], ["smiles"])])))
    assert pa.Table.from_batches(found).to_pylist() == [
        {"smiles": "C1", "reason": "unclosed ring"}, {"smiles": "C)(", "reason": "unbalanced parentheses"}, {"smiles": "C x", "reason": "invalid character"},
    ]


def test_partitions_grow_with_the_strings(spark, monkeypatch):
    monkeypatch.setattr(molecules, "PARTITION_BYTES", 100)
    read = _read(spark, ["C" * n for n in range(1, 101)])
    assert read.rdd.getNumPartitions() == 55  # 5,050 letters and four bytes for each string
    assert read.count() == 100


def test_bond_features_keep_the_partitions_of_their_strings(spark, monkeypatch):
    monkeypatch.setattr(molecules, "PARTITION_BYTES", 100)
    features = structures.bond_features(_read(spark, ["C" * n for n in range(1, 101)]))
    assert features.rdd.getNumPartitions() == 55

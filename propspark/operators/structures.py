"""Atom, bond and feature tables of structures, and their charges without counterions.

Structures come from ``molecules.read_structures``: one row each, with arrays of
atoms and bonds.  Features are expressions over those arrays, so every table
here is built without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark import presets
from propspark.functions import chemistry
from propspark.operators import lookups
from propspark.operators.molecules import map_structures, slices


def atom_table(molecules: DataFrame) -> DataFrame:
    """``smiles, atom, symbol, charge, aromatic, fragment``: one row per atom."""
    atoms = molecules.select("smiles", F.posexplode("atoms").alias("atom", "a"))
    return atoms.select("smiles", "atom", "a.symbol", "a.charge", "a.aromatic", "a.fragment")


def bond_table(molecules: DataFrame) -> DataFrame:
    """``smiles, src, dst, bond_order, in_ring``: one row per bond."""
    return molecules.select("smiles", F.inline("bonds"))


def one_hot(value: Column, vocabulary: tuple, unknown: bool = True) -> Column:
    """0/1 slots for ``vocabulary``; with ``unknown`` an extra last slot catches other values.

    Without ``unknown`` a value outside the vocabulary raises.
    """
    slots = [F.when(value == F.lit(v), 1).otherwise(0) for v in vocabulary]
    if unknown:
        slots.append(F.when(value.isin(*vocabulary), 0).otherwise(1))
        return F.array(*slots)
    check = F.when(value.isin(*vocabulary), F.lit(0)).otherwise(
        F.raise_error(F.concat(F.lit("value outside vocabulary: "), value.cast("string")))
    )
    return F.array(*[s + check for s in slots])


def atom_vector(atom: Column) -> Column:
    """The 39 slots of an atom in the graph models."""
    return F.concat(
        one_hot(atom["symbol"], presets.ATOM_ELEMENTS),
        F.array(*[F.when(atom["degree"] == d, 1).otherwise(0) for d in presets.ATOM_DEGREES]),
        F.array(atom["charge"]),
        F.array(F.lit(0)),
        one_hot(F.lit("other"), presets.HYBRIDISATIONS),
        F.array(atom["aromatic"].cast("int")),
        F.array(*[F.when(F.least(atom["hydrogens"], F.lit(4)) == h, 1).otherwise(0) for h in presets.HYDROGEN_COUNTS]),
        F.array(F.lit(0), F.lit(0), F.lit(0)),
    )


def _usual(molecules: DataFrame, max_degree: int) -> DataFrame:
    return molecules.where(F.coalesce(F.array_max("atoms.degree"), F.lit(0)) <= max_degree)


def with_atom_vectors(molecules: DataFrame, max_degree: int = 5) -> DataFrame:
    """``molecules`` with ``features``, a vector per atom; structures with a degree above ``max_degree`` are dropped."""
    return _usual(molecules, max_degree).withColumn("features", F.transform("atoms", atom_vector))


def atom_features(molecules: DataFrame, max_degree: int = 5) -> DataFrame:
    """``smiles, atom, features``: the vector of every atom."""
    # Built after the atoms have rows of their own, the vectors are part of the generated code.
    atoms = _usual(molecules, max_degree).select("smiles", F.posexplode("atoms").alias("atom", "a"))
    return atoms.select("smiles", "atom", atom_vector(F.col("a")).alias("features"))


def bond_vector(bond: Column) -> Column:
    """The 10 slots of a bond: order one-hot, conjugated 0, ring flag, stereo none."""
    return F.concat(
        F.array(*[F.when(bond["bond_order"] == o, 1).otherwise(0) for o in presets.BOND_ORDERS]),
        F.array(F.lit(0)),
        F.array(bond["in_ring"].cast("int")),
        F.array(F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
    )


def bond_features(molecules: DataFrame) -> DataFrame:
    """``smiles, src, dst, features``: the vector of every bond."""
    return molecules.select("smiles", F.explode("bonds").alias("b")).select("smiles", "b.src", "b.dst", bond_vector(F.col("b")).alias("features"))


def edge_list(molecules: DataFrame) -> DataFrame:
    """Both directions of every bond (features + 0) and a self-loop per atom (ten zeros + 1)."""
    loops = F.transform("atoms", lambda _, i: F.struct(i.alias("src"), i.alias("dst"), F.lit(None).cast("string").alias("bond_order"), F.lit(False).alias("in_ring")))
    links = molecules.select("smiles", F.inline(F.concat("bonds", loops)))
    is_loop = F.col("src") == F.col("dst")
    loop = F.array(*([F.lit(0)] * 10 + [F.lit(1)]))
    bond = F.concat(bond_vector(F.struct("bond_order", "in_ring")), F.array(F.lit(0)))
    way = lambda src, dst: F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
    ways = F.when(is_loop, F.array(way("src", "dst"))).otherwise(F.array(way("src", "dst"), way("dst", "src")))
    return links.select("smiles", F.when(is_loop, loop).otherwise(bond).alias("features"), F.inline(ways)).select("smiles", "src", "dst", "features")


def strip_counterions(structures: DataFrame, counterions: DataFrame, col: str = "smiles", ion_col: str = "fragment") -> DataFrame:
    """``stripped`` (fragments that are not counterions, in order) and ``n_removed``.

    The counterion list is attached as one broadcast array after a size
    check; a long list takes the explode/anti-join/regroup path instead.
    """
    ions = lookups.lookup_as_array(counterions, ion_col, "_ions")
    if ions is not None:
        with_ions = lookups.attach(structures, ions)
        return with_ions.select(
            "*",
            chemistry.strip_fragments(F.col(col), F.col("_ions")).alias("stripped"),
            chemistry.count_dropped(F.col(col), F.col("_ions")).cast("int").alias("n_removed"),
        ).drop("_ions")
    parts = structures.select(col, F.posexplode(chemistry.fragments(F.col(col))).alias("_pos", "_frag"))
    marked = parts.join(
        counterions.select(F.col(ion_col).alias("_frag")).distinct().withColumn("_ion", F.lit(True)), "_frag", "left"
    )
    kept = F.array_sort(F.collect_list(F.when(F.col("_ion").isNull(), F.struct("_pos", "_frag"))))
    regrouped = marked.groupBy(col).agg(
        F.array_join(F.transform(kept, lambda s: s["_frag"]), ".").alias("stripped"),
        F.count_if(F.col("_ion").isNotNull()).cast("int").alias("n_removed"),
    )
    return structures.join(regrouped, col)


def net_charges(structures: DataFrame, counterions: DataFrame, col: str = "smiles", ion_col: str = "fragment") -> DataFrame:
    """``charge`` of the non-counterion fragments and the ``charge_class`` it implies."""
    ions = lookups.lookup_as_array(counterions, ion_col, "_ions")
    if ions is not None:
        with_ions = lookups.attach(structures, ions)
        out = with_ions.withColumn("charge", chemistry.charge_of_kept(F.col(col), F.col("_ions")).cast("int")).drop("_ions")
    else:
        stripped = strip_counterions(structures, counterions, col, ion_col)
        out = stripped.withColumn(
            "charge", chemistry.formal_charge_sum(F.col("stripped")).cast("int")
        ).drop("stripped", "n_removed")
    return out.withColumn("charge_class", chemistry.charge_class(F.col("charge"), chemistry.any_charged_atom(F.col(col))))


def graph_sizes(molecules: DataFrame) -> DataFrame:
    """``smiles, n_atoms, n_bonds``; ``molecules`` may be strings alone, which are then read in the same task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            sizes = [pc.list_value_length(part.column(c)) for c in ("atoms", "bonds")]
            yield pa.RecordBatch.from_arrays([part.column("smiles"), *sizes], ["smiles", "n_atoms", "n_bonds"])

    return map_structures(molecules, count, "smiles string, n_atoms int, n_bonds int")


def structure_descriptors(molecules: DataFrame, elements: DataFrame) -> DataFrame:
    """Heavy-atom mass and counts of carbons, heteroatoms, aromatic atoms, fragments and rings.

    ``molecules`` may be strings alone, which are then read in the same task.
    """
    # One entry per chemical element.
    masses = elements.agg(F.map_from_entries(F.collect_list(F.struct("symbol", "mass")))).first()[0]
    names = ["heavy_mass", "n_carbon", "n_hetero", "n_aromatic", "n_atoms", "n_bonds"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 200_000):
            owner, atoms = np.asarray(pc.list_parent_indices(part.column("atoms"))), pc.list_flatten(part.column("atoms"))
            symbols = atoms.field("symbol").dictionary_encode()
            known, code = symbols.dictionary.to_pylist(), np.asarray(symbols.indices)
            is_ = lambda name: np.array([s == name for s in known], bool)[code]
            heavy, carbon = ~is_("H"), is_("C")
            count = lambda which: pa.array(np.bincount(owner[which], minlength=len(part)), pa.int32())
            # An element without a mass leaves the sum unknown.
            mass = np.array([np.nan if masses.get(s) is None else masses[s] for s in known], float)[code]
            total = np.bincount(owner[heavy], mass[heavy], len(part))
            columns = [pa.array(total, mask=np.isnan(total)), count(carbon), count(heavy & ~carbon), count(np.asarray(atoms.field("aromatic")))]
            sizes = [pc.list_value_length(part.column(c)) for c in ("atoms", "bonds")]
            yield pa.RecordBatch.from_arrays([part.column("smiles"), *columns, *sizes], ["smiles", *names])

    counted = map_structures(molecules, describe, "smiles string, heavy_mass double, " + ", ".join(f"{c} int" for c in names[1:]))
    n_fragments = F.regexp_count("smiles", F.lit(r"\.")) + 1
    return counted.select("smiles", *names[:4], n_fragments.alias("n_fragments"), (F.col("n_bonds") - F.col("n_atoms") + n_fragments).alias("n_rings"))

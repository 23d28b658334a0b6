"""Jobs that turn structure strings into charges, atoms, bonds and graph inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propspark.functions import classes
from propspark.operators import fingerprints, molecules, splits, structures
from propspark.session import ensure_checkpoint_dir, scratch_path
from propspark.sources import sinks, tables


def _distinct_smiles(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_literature(spark, root).select("smiles").distinct()


def strip_counterions(spark: SparkSession, root: str) -> DataFrame:
    """Each structure with its counterion fragments removed and how many were removed."""
    return structures.strip_counterions(_distinct_smiles(spark, root), tables.read_counterions(spark, root)).select(
        "smiles", "stripped", "n_removed"
    )


def charge_class(spark: SparkSession, root: str) -> DataFrame:
    """Net charge of each structure after counterion removal and the class it implies."""
    return structures.net_charges(_distinct_smiles(spark, root), tables.read_counterions(spark, root)).select(
        "smiles", "charge", "charge_class"
    )


def class_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Structures whose curated class disagrees with the class their charges imply."""
    pairs = tables.read_literature(spark, root).select("smiles", "surfactant_type").distinct()
    charged = structures.net_charges(pairs, tables.read_counterions(spark, root))
    curated = classes.fold_class(F.col("surfactant_type"))
    derived = classes.fold_class(F.col("charge_class"))
    disagree = (
        ~F.col("surfactant_type").eqNullSafe(F.lit("mixture"))
        & (curated.isNull() | derived.isNull() | (curated != derived))
    )
    return charged.where(disagree).select("smiles", "surfactant_type", "charge", "charge_class")


def well_formed(spark: SparkSession, root: str) -> DataFrame:
    """``smiles, atoms, bonds`` of every structure string that can be read."""
    return molecules.read_structures(tables.read_literature(spark, root)).where("reason is null").drop("reason")


def atom_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per atom of every well-formed structure; rejects go to ``out_dir`` (default: a new scratch folder)."""
    rejected = molecules.malformed_structures(tables.read_literature(spark, root))
    sinks.write_table(rejected, f"{out_dir or scratch_path(spark, 'structures')}/rejected_structures")
    return structures.atom_table(well_formed(spark, root))


def bond_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per bond with both atom indices, bond order and ring membership."""
    return structures.bond_table(well_formed(spark, root))


def atom_features(spark: SparkSession, root: str) -> DataFrame:
    """The 39-slot feature vector of every atom."""
    return structures.atom_features(well_formed(spark, root))


def bond_features(spark: SparkSession, root: str) -> DataFrame:
    """The 10-slot feature vector of every bond."""
    return structures.bond_features(well_formed(spark, root))


def edge_list(spark: SparkSession, root: str) -> DataFrame:
    """Directed edges with features: both directions of each bond and a self-loop per atom."""
    return structures.edge_list(well_formed(spark, root))


def pack_graphs(spark: SparkSession, root: str, batch_size: int = 64) -> DataFrame:
    """Batches of ``batch_size`` graphs in smiles order, with each graph's node offset in its batch."""
    ensure_checkpoint_dir(spark)
    # Sorting reads its input twice.
    sizes = structures.graph_sizes(tables.read_literature(spark, root)).checkpoint()
    graphs = sizes.select("smiles", "n_atoms", (2 * F.col("n_bonds") + F.col("n_atoms")).alias("n_edges"), F.lit(0).alias("_all"))
    ranked = splits.rank_within(graphs, ["_all"], ["smiles"], "_pos", n_groups=1)
    ranked = ranked.withColumn("batch", F.floor(F.col("_pos") / batch_size).cast("int"))
    w = Window.partitionBy("batch").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    out = ranked.withColumn("node_offset", F.coalesce(F.sum("n_atoms").over(w), F.lit(0)).cast("bigint"))
    return out.select("smiles", "batch", "node_offset", "n_atoms", "n_edges")


def structure_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-atom mass and counts of carbons, heteroatoms, aromatic atoms, fragments and rings."""
    return structures.structure_descriptors(tables.read_literature(spark, root), tables.read_elements(spark, root))


def circular_fingerprint(spark: SparkSession, root: str, radius: int = 2, n_bits: int = 2048) -> DataFrame:
    """Hashed circular atom-neighbourhood fingerprint per structure (set bit positions)."""
    return fingerprints.circular_fingerprint(tables.read_literature(spark, root), radius, n_bits)


def path_fingerprint(spark: SparkSession, root: str, max_len: int = 7, n_bits: int = 2048) -> DataFrame:
    """Hashed fingerprint of linear bond paths of 1 to ``max_len`` bonds (set bit positions)."""
    return fingerprints.path_fingerprint(tables.read_literature(spark, root), max_len, n_bits)


def graph_embedding(spark: SparkSession, root: str, layers: int = 2) -> DataFrame:
    """One vector per structure: neighbour averaging of atom features, summed over atoms."""
    return fingerprints.graph_embedding(tables.read_literature(spark, root), layers)

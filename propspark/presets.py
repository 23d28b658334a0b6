"""Names, units and constants of the surfactant property data.

Everything domain-specific lives here so that the operators can stay generic:
they take column names and mappings as arguments, and these presets supply the
values used for surfactant tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six measured properties, in the order used for label vectors.
PROPERTIES = ("pcmc", "aw_st_cmc", "gamma_max", "area_min", "pi_cmc", "pc20")

# Property names as spelled in source files and metric documents.
SOURCE_SPELLING = {
    "pcmc": "pCMC",
    "aw_st_cmc": "AW_ST_CMC",
    "gamma_max": "Gamma_max",
    "area_min": "Area_min",
    "pi_cmc": "Pi_CMC",
    "pc20": "pC20",
}

# Column names of the published CSV files.
FILE_COLUMNS = {
    "smiles": "SMILES",
    "surfactant_type": "Surfactant_Type",
    "type": "type",
    "temp_celsius": "Temp_Celsius",
    "ref_cmc": "Ref_CMC",
    "ref_gamma_max": "Ref_Gamma_max",
    **SOURCE_SPELLING,
}

# Surface excess is stored in mol/m²; models work in µmol/m².
GAMMA_MODEL_FACTOR = 1e6
MODEL_UNIT_FACTORS = {"gamma_max": GAMMA_MODEL_FACTOR}

# Fine class -> coarse class used for strata and splits.  Unknown -> null.
SPLIT_CLASS_MAP = {
    "gemini anionic": "anionic",
    "gemini zwitterionic": "zwitterionic",
    "cationic": "cationic",
    "gemini cationic": "gemini cationic",
    "anionic": "anionic",
    "zwitterionic": "zwitterionic",
    "non-ionic": "non-ionic",
    "sugar-based non-ionic": "sugar-based non-ionic",
    "mixture": "mixture",
}

# Fine class -> class used in distribution reports.  Mixtures and unknown -> null.
REPORT_CLASS_MAP = {
    "anionic": "anionic",
    "gemini anionic": "anionic",
    "zwitterionic": "zwitterionic",
    "gemini zwitterionic": "zwitterionic",
    "non-ionic": "non-ionic",
    "sugar-based non-ionic": "non-ionic",
    "cationic": "cationic",
    "gemini cationic": "gemini cationic",
}

# Fold both curated and structure-derived classes to one level for audits.
COARSE_CLASS_MAP = {
    "gemini anionic": "anionic",
    "gemini zwitterionic": "zwitterionic",
    "sugar-based non-ionic": "non-ionic",
}

MIXTURE = "mixture"

# Physical constants.
GAS_CONSTANT = 8.31446261815324  # J/(mol K)
AVOGADRO = 6.02214076e23  # 1/mol
KELVIN_OFFSET = 273.15
# Surface tension of pure water (mN/m) at 20, 25 and 30 °C.
WATER_TENSION = {20: 72.75, 25: 71.97, 30: 71.18}
# The pC20 and Langmuir formulas use a fixed water tension, whatever the temperature.
FIXED_WATER_TENSION = 72.0
PC20_TENSION_DROP = 20.0
LN10_APPROX = 2.303

# Open physical bounds (low, high) checked on measured and derived values.
RANGE_RULES = {
    "pi_cmc": (0.0, 100.0),
    "area_min": (0.001, 10.0),
    "pc20": (0.0, 10.0),
}


@dataclass(frozen=True)
class Task:
    """A modelling task: a name and the targets it predicts."""

    name: str
    targets: tuple[str, ...]

    @property
    def single(self) -> bool:
        return len(self.targets) == 1


TASKS = {
    "all": Task("all", PROPERTIES),
    "multi": Task("multi", ("pcmc", "aw_st_cmc", "gamma_max")),
    "cmc": Task("cmc", ("pcmc",)),
    "awst": Task("awst", ("aw_st_cmc",)),
    "gamma": Task("gamma", ("gamma_max",)),
    "pc20": Task("pc20", ("pc20",)),
}

# Other accepted names of the tasks.
TASK_ALIASES = {
    "pcmc": "cmc",
    "CMC": "cmc",
    "pCMC": "cmc",
    "aw_st_cmc": "awst",
    "AW_ST_CMC": "awst",
    "gamma_max": "gamma",
    "Gamma_max": "gamma",
    "pC20": "pc20",
    "PC20": "pc20",
}

SINGLE_TASKS = ("cmc", "awst", "gamma", "pc20")


def resolve_task(name: str | None) -> Task:
    """Return the task called ``name`` (``None`` means ``all``); unknown names raise."""
    if name is None:
        return TASKS["all"]
    key = TASK_ALIASES.get(name, name)
    if key not in TASKS:
        raise ValueError(f"unknown task {name!r}; expected one of {sorted(TASKS)}")
    return TASKS[key]


# Atom feature vocabularies of the graph models.
ATOM_ELEMENTS = ("B", "C", "N", "O", "F", "Si", "P", "S", "Cl", "As", "Se", "Br", "Te", "I", "At")
ATOM_DEGREES = (0, 1, 2, 3, 4, 5)
HYBRIDISATIONS = ("SP", "SP2", "SP3", "SP3D", "SP3D2")
HYDROGEN_COUNTS = (0, 1, 2, 3, 4)
BOND_ORDERS = ("single", "double", "triple", "aromatic")
BOND_STEREO = ("none", "any", "Z", "E")

# Smallest normal valences of the organic-subset elements, for implicit hydrogens.
NORMAL_VALENCES = {
    "B": (3,),
    "C": (4,),
    "N": (3, 5),
    "O": (2,),
    "P": (3, 5),
    "S": (2, 4, 6),
    "F": (1,),
    "Cl": (1,),
    "Br": (1,),
    "I": (1,),
}

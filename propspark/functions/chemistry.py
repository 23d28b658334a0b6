"""Column expressions over structure strings (SMILES text as written).

These read charges and fragments straight from the text with regular
expressions and array functions, all evaluated inside the JVM.  No chemical
perception is done: a structure is what its string spells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracket atom such as [N+], [nH+], [C@@H] or [NH4+].
BRACKET_ATOM = r"\[[^\[\]]*\]"
# The charge part of a bracket atom: a run of + or - signs, optionally followed by a count.
CHARGE_PART = r"(\++|-+)([0-9]*)"

CHARGE_CLASSES = {
    -2: "gemini anionic",
    -1: "anionic",
    1: "cationic",
    2: "gemini cationic",
    3: "gemini cationic",
    4: "gemini cationic",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracket_charge(atom: Column) -> Column:
    """Formal charge of one bracket atom: [N+] +1, [O-] -1, [X+2] and [X++] +2."""
    signs = F.regexp_extract(atom, CHARGE_PART, 1)
    digits = F.regexp_extract(atom, CHARGE_PART, 2)
    magnitude = F.when(digits == "", F.length(signs)).otherwise(digits.cast("int"))
    sign = F.when(F.startswith(signs, F.lit("+")), F.lit(1)).when(F.startswith(signs, F.lit("-")), F.lit(-1)).otherwise(0)
    return sign * magnitude


def bracket_atoms(text: Column | str) -> Column:
    return F.regexp_extract_all(_col(text), F.lit(BRACKET_ATOM), 0)


def formal_charge_sum(text: Column | str) -> Column:
    """Sum of the formal charges written in the bracket atoms of a string."""
    charges = F.transform(bracket_atoms(text), bracket_charge)
    return F.aggregate(charges, F.lit(0), lambda acc, x: acc + x)


def any_charged_atom(text: Column | str) -> Column:
    return F.exists(bracket_atoms(text), lambda a: bracket_charge(a) != 0)


def fragments(text: Column | str) -> Column:
    """The '.'-separated parts of a structure string."""
    return F.split(_col(text), r"\.", -1)


def strip_fragments(text: Column | str, drop: Column) -> Column:
    """Fragments of ``text`` that are not in the array ``drop``, rejoined with '.'."""
    kept = F.filter(fragments(text), lambda f: ~F.array_contains(drop, f))
    return F.array_join(kept, ".")


def count_dropped(text: Column | str, drop: Column) -> Column:
    return F.size(F.filter(fragments(text), lambda f: F.array_contains(drop, f)))


def charge_of_kept(text: Column | str, drop: Column) -> Column:
    """Net formal charge of the fragments that are not in ``drop``."""
    kept = F.filter(fragments(text), lambda f: ~F.array_contains(drop, f))
    per_fragment = F.transform(kept, formal_charge_sum)
    return F.aggregate(per_fragment, F.lit(0), lambda acc, x: acc + x)


def charge_class(charge: Column | str, any_charged: Column | str) -> Column:
    """Class from the net charge; at 0, zwitterionic if any atom is charged, else non-ionic."""
    z = _col(charge)
    expr = F.when(z == 0, F.when(_col(any_charged), F.lit("zwitterionic")).otherwise(F.lit("non-ionic")))
    for value, name in CHARGE_CLASSES.items():
        expr = expr.when(z == value, F.lit(name))
    return expr

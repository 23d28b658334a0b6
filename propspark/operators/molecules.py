"""Structure strings read into atoms and bonds, many structures at a time.

The tokens of all strings of an Arrow batch are columns of numbers.  An atom is
bonded to the latest atom of its branch, a ring label joins the atoms before its
two places.  Atoms and bonds stay in the row of their structure, as arrays, so
nothing is shuffled beyond the removal of repeated strings, and later steps work
row by row as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark import presets

BARE_ATOMS = frozenset(["Br", "Cl", *"BCNOPSFIbcnops"])
# Element, hydrogens and charge of a bracket atom, after an optional isotope number.
BRACKET = re.compile(r"\[[0-9]*(se|as|te|[A-Z][a-z]?|[a-z])?([^H\]]*H([0-9]*))?")
CHARGE = re.compile(r"(\++|-+)([0-9]*)")
# What a token is.
ATOM, BOND, OPEN, CLOSE, DOT, RING, OTHER = range(7)
MARKS = {"(": OPEN, ")": CLOSE, ".": DOT}
# Bond symbols as places in ``presets.BOND_ORDERS`` plus 1; other symbols say nothing about the order.
BOND_SYMBOLS = {"=": 2, "#": 3, ":": 4} | dict.fromkeys("-$/\\", 5)
BOND_VALENCE = np.array([1, 2, 3, 1])

# Text read at once.
STEP_BYTES = 100_000
# Strings in a partition, at most.  Tables repeat a structure's string for each atom or bond, and Parquet
# writes it once only while the distinct strings of a file fit into a dictionary of 1 MB.
PARTITION_BYTES = 800_000

ATOMS = "array<struct<symbol:string,charge:int,aromatic:boolean,fragment:int,degree:int,hydrogens:int>>"
BONDS = "array<struct<src:int,dst:int,bond_order:string,in_ring:boolean>>"


def _tokens(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """The text each token stands in, and the tokens: ``[...]``, ``Br``, ``Cl``, ``%`` with two digits, or one character."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    begins = np.zeros(len(data) + 1, bool)
    begins[ends] = True
    # Whether a token starts at a byte; the later bytes of a character never start one.
    starts = (data & 0xC0) != 0x80
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    for first, second in ("Br", "Cl"):
        at = np.flatnonzero(data == ord(second))
        starts[at[(data[at - 1] == ord(first)) & ~begins[at]]] = False
    at = np.flatnonzero(data[:-2] == ord("%"))
    at = at[is_digit[at + 1] & is_digit[at + 2] & ~begins[at + 1] & ~begins[at + 2]]
    starts[at + 1] = starts[at + 2] = False
    brackets = np.flatnonzero((data == ord("[")) | (data == ord("]")))
    is_open, text = data[brackets] == ord("["), np.searchsorted(ends, brackets, "right")
    pairs = np.flatnonzero(is_open[:-1] & ~is_open[1:] & (text[:-1] == text[1:]))
    change = np.zeros(len(data) + 1, np.int8)
    change[brackets[pairs] + 1] = 1
    change[brackets[pairs + 1] + 1] -= 1
    starts &= np.cumsum(change[:-1], dtype=np.int8) == 0
    places = np.flatnonzero(starts)
    per_text = np.diff(np.searchsorted(places, ends))
    tokens = pa.StringArray.from_buffers(len(places), pa.py_buffer(np.append(places, len(data)).astype(np.int32)), pa.py_buffer(data))
    return np.repeat(np.arange(len(texts)), per_text), tokens


def _bracket_atom(token: str) -> tuple[str, int, int]:
    """Element as written, charge and hydrogens of a bracket atom."""
    element, has_hydrogens, count = BRACKET.match(token).groups()
    charge = CHARGE.search(token)
    size = int(charge[2] or len(charge[1])) if charge else 0
    return element or "", size if charge and charge[1][0] == "+" else -size, int(count or 1) if has_hydrogens else 0


def _free_hydrogens(symbol: str, used: int) -> int:
    """Smallest normal valence not below the bond-order sum, minus that sum."""
    return next((v - used for v in presets.NORMAL_VALENCES.get(symbol, ()) if v >= used), 0)


def _describe(token: str) -> tuple[int, int, str, int, bool, list[int]]:
    """Kind of a token and its bond symbol; for atoms element, charge, aromaticity and hydrogens by bond-order sum."""
    if token in BARE_ATOMS or token[0] == "[" and len(token) > 1:
        bare = token in BARE_ATOMS
        element, charge, hydrogens = (token, 0, 0) if bare else _bracket_atom(token)
        symbol = element[:1].upper() + element[1:]
        return ATOM, 0, symbol, charge, element[:1].islower(), [_free_hydrogens(symbol, used) if bare else hydrogens for used in range(8)]
    if token in BOND_SYMBOLS:
        return BOND, BOND_SYMBOLS[token], "", 0, False, [0] * 8
    ring = token[0] in "0123456789" or len(token) == 3
    return RING if ring else MARKS.get(token, OTHER), 0, "", 0, False, [0] * 8


def _atoms_before(kind: np.ndarray, owner: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For every token, the place of the atom that a bond from there leads back to, or -1.

    That is the latest atom of the same branch, or the one that the branch hangs from.
    """
    opened = np.flatnonzero(kind == OPEN)
    # An opening stands in its new branch, whose first atom it leads to, and looks for its own atom in the outer one.
    at = np.concatenate([np.flatnonzero((kind != BOND) & (kind != CLOSE)), opened])
    level = depth[at]
    level[len(at) - len(opened) :] -= 1
    asks = np.arange(len(at)) >= len(at) - len(opened)
    branch = owner[at] * (int(depth.max(initial=0)) + 1) + level
    order = np.lexsort((at, branch))
    at, branch, asks = at[order], branch[order], asks[order]
    sets = (kind[at] != RING) & ~asks
    latest = np.maximum.accumulate(np.where(sets, np.arange(len(at)), -1))
    latest = np.append(-1, latest[:-1])[: len(at)]
    known = (latest >= 0) & (branch[latest] == branch)
    found = np.where(known, at[latest], -1)
    before = np.full(len(kind), -1)
    answers = asks | (kind[at] != OPEN)
    before[at[answers]] = found[answers]
    # Step over openings, each to the atom before it.
    left = np.flatnonzero(before >= 0)
    while len(left := left[kind[before[left]] == OPEN]):
        before[left] = before[before[left]]
        left = left[before[left] >= 0]
    before[(before >= 0) & (kind[before] == DOT)] = -1
    return before


def _ring_bonds(parent: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each bond lies on a cycle; ``parent`` is the earlier atom that an atom was bonded to when it appeared.

    Those bonds form trees.  Any other bond closes a cycle with the way between its atoms in their tree.
    """
    closing = parent[high] != low
    on_way = np.zeros(len(parent), bool)
    a, b = low[closing], high[closing]
    across = []
    while len(a):
        a, b = np.minimum(a, b), np.maximum(a, b)
        on_way[b] = True
        up = parent[b]
        across.append(b[up < 0])
        going = (up >= 0) & (up != a)
        a, b = a[going], up[going]
    flags = closing | on_way[high]
    # A bond between two trees may be the only one, so such structures are searched.
    for molecule in np.unique(owner[np.concatenate(across)]) if across else ():
        bonds = np.flatnonzero(owner[high] == molecule)
        first, last = np.searchsorted(owner, [molecule, molecule + 1])
        flags[bonds] = _on_cycles(int(last - first), list(zip((low[bonds] - first).tolist(), (high[bonds] - first).tolist())))
    return flags


def _lists(owner: np.ndarray, size: int, columns: list, kind: str) -> pa.ListArray:
    """``columns`` of items, sorted by ``owner``, as ``size`` lists of the Spark type ``kind``, ATOMS or BONDS."""
    arrow = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_()}
    fields = [field.split(":") for field in kind.removeprefix("array<struct<").removesuffix(">>").split(",")]
    items = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, arrow[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), items)


class _Syntax:
    """The tokens of ``texts`` and why each text is malformed, if it is.

    ``code`` is a token's place in ``described``, the columns of ``_describe``.
    ``rings`` are the places of ring labels by text and label, ``nth`` counts each label's.
    """

    def __init__(self, texts: pa.Array):
        size = len(texts)
        owner, tokens = _tokens(texts.cast(pa.string()))
        tokens = tokens.dictionary_encode()
        code, distinct = np.asarray(tokens.indices).astype(np.int64), tokens.dictionary.to_pylist()
        described = list(zip(*map(_describe, distinct))) if distinct else [()] * 6
        kind = np.array(described[0], np.int64)[code]

        starts = np.searchsorted(owner, np.arange(size))
        depth = np.cumsum((kind == OPEN).astype(np.int64) - (kind == CLOSE))
        depth -= np.append(0, depth)[starts][owner]
        ends = np.searchsorted(owner, np.arange(size), "right")
        unbalanced = np.bincount(owner[depth < 0], minlength=size) > 0
        unbalanced |= (ends > starts) & (np.append(depth, 0)[ends - 1] != 0)
        # A label's places pair up in order: the first opens, the second closes, and the label is free again.
        rings = np.flatnonzero(kind == RING)
        rings = rings[np.lexsort((rings, code[rings], owner[rings]))]
        label = owner[rings] * len(distinct) + code[rings]
        nth = np.arange(len(rings)) - np.searchsorted(label, label)
        open_at_end = (nth % 2 == 0) & (np.append(label[1:], -1)[: len(label)] != label)
        reason = np.full(size, None, object)
        reason[owner[rings[open_at_end]]] = "unclosed ring"
        reason[unbalanced] = "unbalanced parentheses"
        reason[owner[kind == OTHER]] = "invalid character"
        self.owner, self.code, self.described, self.kind, self.depth = owner, code, described, kind, depth
        self.starts, self.ends, self.rings, self.nth, self.reason = starts, ends, rings, nth, reason


def parse(texts: list[str] | pa.Array) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
    """Why each text is malformed (null if it isn't), its atoms and its bonds."""
    size = len(texts)
    read = _Syntax(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
    owner, code, kind, depth, reason = read.owner, read.code, read.kind, read.depth, read.reason
    starts, ends, rings, nth = read.starts, read.ends, read.rings, read.nth
    _, symbols, elements, charges, aromatic, hydrogens = read.described

    good = np.equal(reason, None)
    rings, nth = rings[good[owner[rings]]], nth[good[owner[rings]]]
    kind = np.where(good[owner], kind, BOND)  # tokens of malformed texts are passed over
    before = _atoms_before(kind, owner, depth)
    # The bond symbol just before a token, in the same text.
    symbol = np.append(0, np.array(symbols, np.int64)[code])[:-1]
    symbol[starts[ends > starts]] = 0
    at = np.flatnonzero(kind == ATOM)
    number = np.full(len(kind) + 1, -1)  # the last place answers for "no atom"
    number[at] = np.arange(len(at))
    parent = number[before[at]]

    opening, closing = rings[nth % 2 == 0], rings[nth % 2 == 1]
    bonded = at[parent >= 0]
    place = np.concatenate([bonded, closing])
    ends_of = np.concatenate([[parent[parent >= 0], number[bonded]], [number[before[opening]], number[before[closing]]]], axis=1)
    mark = np.concatenate([symbol[bonded], np.where(symbol[opening] > 0, symbol[opening], symbol[closing])])
    real = np.flatnonzero((ends_of >= 0).all(axis=0) & (ends_of[0] != ends_of[1]))
    real = real[np.argsort(place[real], kind="stable")]
    low, high, mark = ends_of[:, real].min(axis=0), ends_of[:, real].max(axis=0), mark[real]
    # Two atoms joined twice have one bond, with the later order.
    _, first, same = np.unique(low * max(len(at), 1) + high, return_index=True, return_inverse=True)
    latest = np.zeros(len(first), np.int64)
    latest[same] = mark
    order = np.argsort(first)
    low, high, mark = low[first][order], high[first][order], latest[order]

    code, of = code[at], owner[at]
    is_aromatic = np.array(aromatic, bool)[code]
    bond_order = np.where((mark > 0) & (mark < 5), mark - 1, np.where(is_aromatic[low] & is_aromatic[high], 3, 0))
    both = np.concatenate([low, high])
    used = is_aromatic + np.bincount(both, np.tile(BOND_VALENCE[bond_order], 2), len(at)).astype(np.int64)
    free = np.array(hydrogens, np.int64).reshape(-1, 8)[code, np.minimum(used, 7)]
    dots = np.append(0, np.cumsum(kind == DOT))
    fragment = dots[at] - dots[starts[of]]
    element = pa.array(elements, pa.string()).take(pa.array(code))
    atoms = [element, np.array(charges, np.int64)[code], is_aromatic, fragment, np.bincount(both, minlength=len(at)), free]
    bases = np.searchsorted(of, of[high])
    orders = pa.array(presets.BOND_ORDERS, pa.string()).take(pa.array(bond_order))
    bonds = [low - bases, high - bases, orders, _ring_bonds(parent, low, high, of)]
    return pa.array(reason, pa.string()), _lists(of, size, atoms, ATOMS), _lists(of[high], size, bonds, BONDS)


def _on_cycles(n_atoms: int, bonds: list[tuple[int, int]]) -> list[bool]:
    """Whether each bond lies on a cycle.

    A depth-first tree leaves some bonds out, and each of those leads from an
    atom up to one of its ancestors.  A tree bond lies on a cycle when such a
    bond starts below it and ends above it, which counts from the leaves tell.
    """
    near: list[list[tuple[int, int]]] = [[] for _ in range(n_atoms)]
    for e, (a, b) in enumerate(bonds):
        near[a].append((b, e))
        near[b].append((a, e))
    above = [(-1, -1)] * n_atoms  # parent and the bond to it
    seen, done, order = [False] * n_atoms, [False] * len(bonds), []
    closing = [0] * n_atoms
    flags = [False] * len(bonds)
    for root in range(n_atoms):
        if seen[root]:
            continue
        seen[root], path = True, [(root, iter(near[root]))]
        order.append(root)
        while path:
            v, rest = path[-1]
            for u, e in rest:
                if done[e]:
                    continue
                done[e] = True
                if seen[u]:  # u is an ancestor of v: the cycle covers the tree from v up to u
                    flags[e] = True
                    closing[v] += 1
                    closing[u] -= 1
                else:
                    seen[u], above[u] = True, (v, e)
                    order.append(u)
                    path.append((u, iter(near[u])))
                    break
            else:
                path.pop()
    for v in reversed(order):
        parent, e = above[v]
        if e >= 0:
            flags[e] = closing[v] > 0
            closing[parent] += closing[v]
    return flags


def _distinct_strings(df: DataFrame, col: str) -> DataFrame:
    strings = df.select(F.col(col).alias("smiles")).where("smiles is not null")
    size = strings.agg(F.sum(F.octet_length("smiles") + 4)).first()[0] or 0
    # Strings are short next to the work on them: with a stated number, adaptive execution does not merge their partitions.
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))
    return strings.repartition(parts, "smiles").distinct()


def _n_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch.column(0))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, STEP_BYTES, _n_bytes):
        yield pa.RecordBatch.from_arrays([part.column(0), *parse(part.column(0))], ["smiles", "reason", "atoms", "bonds"])


def with_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` with the ``atoms, bonds`` of the strings in their first column; rows that can't be read are left out."""
    for part in slices(batches, STEP_BYTES, _n_bytes):
        reason, atoms, bonds = parse(part.column(0))
        yield pa.RecordBatch.from_arrays([*part.columns, atoms, bonds], [*part.schema.names, "atoms", "bonds"]).filter(pc.is_null(reason))


def well_formed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``smiles, atoms, bonds`` of the strings in ``batches`` that can be read."""
    for part in _parsed(batches):
        good = part.filter(pc.is_null(part.column("reason"))) if part.column("reason").null_count < len(part) else part
        yield good.select(["smiles", "atoms", "bonds"])


def map_structures(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` on batches of ``smiles, atoms, bonds``.

    ``df`` has those columns, or only ``smiles``: then every distinct string is
    read by the task that works on it, and its atoms and bonds never leave it.
    """
    if "atoms" in df.columns:
        return df.mapInArrow(work, schema)
    return _distinct_strings(df, "smiles").mapInArrow(lambda batches: work(well_formed(batches)), schema)


def read_structures(df: DataFrame, col: str = "smiles") -> DataFrame:
    """``smiles, reason, atoms, bonds`` of every distinct string; malformed ones have a ``reason`` and no atoms."""
    return _distinct_strings(df, col).mapInArrow(_parsed, f"smiles string, reason string, atoms {ATOMS}, bonds {BONDS}")


def rejected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``smiles, reason`` of the strings in ``batches`` that can't be read."""
    for part in slices(batches, STEP_BYTES, _n_bytes):
        reasons = pa.array(_Syntax(part.column(0)).reason, pa.string())
        yield pa.RecordBatch.from_arrays([part.column(0), reasons], ["smiles", "reason"]).filter(pc.is_valid(reasons))


def malformed_structures(df: DataFrame, col: str = "smiles") -> DataFrame:
    """``smiles, reason`` of every distinct string that can't be read."""
    return _distinct_strings(df, col).mapInArrow(rejected, "smiles string, reason string")


class Graphs:
    """The molecules of an Arrow batch as one graph in numpy arrays.

    ``owner`` is each atom's molecule.  Every bond stands in ``a, b`` in both
    directions, sorted by ``a``; ``bond`` is its number, ``order`` its order and
    ``in_ring`` whether it lies on a cycle.
    ``first`` is the place of an atom's first bond, with the end appended.
    """

    def __init__(self, batch: pa.RecordBatch):
        atoms, bonds = batch.column("atoms"), batch.column("bonds")
        self.size = len(batch)
        self.owner = np.asarray(pc.list_parent_indices(atoms)).astype(np.int64)
        self.atoms, flat = pc.list_flatten(atoms), pc.list_flatten(bonds)
        self.counts = np.bincount(self.owner, minlength=self.size)
        base = (np.cumsum(self.counts) - self.counts)[np.asarray(pc.list_parent_indices(bonds))]
        src, dst = (np.asarray(flat.field(i)).astype(np.int64) + base for i in (0, 1))
        orders = np.asarray(pc.index_in(flat.field(2), pa.array(presets.BOND_ORDERS))).astype(np.int64)
        a, b = np.concatenate([src, dst]), np.concatenate([dst, src])
        by_atom = np.lexsort((b, a))
        self.a, self.b = a[by_atom], b[by_atom]
        self.bond, self.order = np.tile(np.arange(len(src)), 2)[by_atom], np.tile(orders, 2)[by_atom]
        self.in_ring = np.tile(np.asarray(flat.field(3)), 2)[by_atom]
        self.first = np.searchsorted(self.a, np.arange(len(self.owner) + 1))

    def neighbour_sums(self, values: np.ndarray) -> np.ndarray:
        """For every atom, the sum of ``values`` (one row per directed bond) over its bonds."""
        out = np.zeros((len(self.owner), *values.shape[1:]), values.dtype)
        bonded = np.flatnonzero(np.diff(self.first))
        if len(bonded):
            out[bonded] = np.add.reduceat(values, self.first[bonded])
        return out

    def steps(self, atoms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bonds out of ``atoms``: the place in ``atoms`` that each starts from, and its place in ``b``."""
        counts = self.first[atoms + 1] - self.first[atoms]
        start = np.repeat(np.arange(len(atoms)), counts)
        return start, np.arange(len(start)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[atoms][start]


def _n_atoms(batch: pa.RecordBatch) -> pa.Array:
    return pc.list_value_length(batch.column("atoms"))


def slices(batches: Iterator[pa.RecordBatch], most: int = 20_000, size: Callable[[pa.RecordBatch], pa.Array] = _n_atoms) -> Iterator[pa.RecordBatch]:
    """Pieces of ``batches`` whose rows have about ``most`` atoms together, or whatever ``size`` counts."""
    for batch in batches:
        part = np.cumsum(np.asarray(size(batch)).astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)

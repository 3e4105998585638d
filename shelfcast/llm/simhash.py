"""SimHash near-duplicates by anchor-point covering.

A fingerprint has 64 bits. They are cut into parts; two fingerprints that differ
in at most ``max_bits`` bits differ in at most ``max_bits // parts`` bits of some
part. Within each part the words of a linear covering code serve as anchors:
every value lies within one bit of an anchor. A fingerprint is copied to all
anchors within that covering radius plus the part's allowed difference, so close
fingerprints always meet at the anchor nearest to either, and are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components

BITS = 64
#: Rows of one anchor that are compared within a task. Larger anchors are cut into pairs of slices.
SLICE_ROWS = 4096
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all shingles of words, as a signed 64-bit number.

    Words are parted by ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle has its whole sequence as the only one; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    flat, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    bounds = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(flat[a:b], seed) for a, b in bounds), "<u8", n)
    ones = sum(np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for i in range(0, n, _CHUNK))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Columns id and fp: one row per input row; null texts count as empty ones."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


class Covering:
    """Anchors of one part of the fingerprint: the words of a code with ``checks`` parity checks.

    Every parity pattern is a column of the check matrix, so each value is an
    anchor or one bit away from one. ``steps[s]`` has the bit flips that lead
    from a value with parities ``s`` to all anchors in reach, nearest first.
    """

    def __init__(self, shift: int, length: int, reach: int, checks: int):
        self.shift, self.length, self.checks = shift, length, checks
        column = [1 + i % (2**checks - 1) for i in range(length)]
        self.rows = [sum(1 << i for i, c in enumerate(column) if c >> r & 1) for r in range(checks)]
        self.steps: list[list[int]] = [[] for _ in range(2**checks)]
        for weight in range(reach + 1):
            for flips in combinations(range(length), weight):
                parities = 0
                for i in flips:
                    parities ^= column[i]
                self.steps[parities].append(sum(1 << i for i in flips))

    def anchors(self, fp: Column) -> Column:
        """All anchors in reach of the fingerprint's part; the first is its own, nearest one."""
        part = F.shiftrightunsigned(fp, self.shift).bitwiseAND(F.lit((1 << self.length) - 1))
        parities = F.lit(0)
        for r, row in enumerate(self.rows):
            parities = parities + F.bit_count(part.bitwiseAND(F.lit(row))) % 2 * 2**r
        steps = F.expr(f"array({', '.join(f'array({", ".join(f"{x}L" for x in s)})' for s in self.steps)})")
        return F.transform(F.get(steps, parities), lambda x: x.bitwiseXOR(part))


def coverings(parts: int, max_bits: int) -> list[Covering]:
    """One code for each of ``parts`` runs of bits, with as many checks as a covering radius of one allows."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [Covering(a, b - a, 1 + max_bits // parts, (b - a + 1).bit_length() - 1) for a, b in zip(edges, edges[1:], strict=False)]


def _forest(ids: np.ndarray, fps: np.ndarray, home: np.ndarray, side: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the close fingerprints of one anchor connect, one per joined row at most.

    Of two rows at least one must be at its own anchor. Where two slices of a
    large anchor meet, rows of the same slice are compared elsewhere.
    """
    root = np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    at_home = np.flatnonzero(home)
    for lo in range(0, len(at_home), 512):
        own = at_home[lo : lo + 512]
        close = np.bitwise_count(fps[own, None] ^ fps[None, :]) <= max_bits
        if side.any():
            close &= side[own, None] != side[None, :]
        for a, b in zip(*np.nonzero(close), strict=True):
            x, y = top(own[a]), top(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                yield int(ids[own[a]]), int(ids[b])


def _compare(max_bits: int):
    """Links within each run of rows with the same anchor; rows come sorted by it."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            ends = np.flatnonzero((rows["anchor"].values[1:] != rows["anchor"].values[:-1]) | (rows["tile"].values[1:] != rows["tile"].values[:-1])) + 1
            last = ends[-1] if len(ends) else 0
            rest = rows.iloc[last:]
            yield links(rows.iloc[:last], ends[:-1])
        if rest is not None:
            yield links(rest, np.empty(0, int))

    def links(rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
        ids, fps, home, side = (rows[c].to_numpy() for c in ("id", "fp", "home", "side"))
        fps = fps.astype("int64").view("uint64")
        cuts = [0, *ends.tolist(), len(rows)]
        found = [x for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1 and home[a:b].any() for x in _forest(ids[a:b], fps[a:b], home[a:b], side[a:b], max_bits)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def close_links(distinct: DataFrame, max_bits: int, parts: int) -> DataFrame:
    """Columns a and b: ids whose links connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row (id, fp) per fingerprint. An anchor with more than
    SLICE_ROWS rows is cut into slices, and each pair of slices is a group of its
    own, so no task holds a large anchor.
    """

    def places_in(part: int, code: Covering) -> Column:
        return F.transform(code.anchors(F.col("fp")), lambda x, i: F.struct((x * parts + part).alias("anchor"), (i == 0).alias("home")))

    places = F.array(*(places_in(i, code) for i, code in enumerate(coverings(parts, max_bits))))
    spread = distinct.select("id", "fp", F.explode(F.flatten(places)).alias("p")).select("id", "fp", "p.anchor", "p.home")
    large = (
        spread.groupBy("anchor").count().where(F.col("count") > SLICE_ROWS)
        .select("anchor", F.ceil(F.col("count") / (SLICE_ROWS // 2)).cast("int").alias("slices"))
    )
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1),
        lambda other: F.struct((F.least("slice", other) * F.col("slices") + F.greatest("slice", other)).alias("tile"), F.when(other == F.col("slice"), 0).when(F.col("slice") < other, 1).otherwise(2).alias("side")),
    )
    sliced = (
        spread.join(large, "anchor", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int"))
        .select("id", "fp", "anchor", "home", F.explode(tiles).alias("t")).select("id", "fp", "anchor", "home", "t.tile", "t.side")
    )
    return sliced.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile").mapInPandas(_compare(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4, parts: int = 3) -> DataFrame:
    """One row per input row: id, fp (the signed fingerprint) and component, the smallest id reachable over links.

    Equal fingerprints always link, those of texts without words too. Rows with a
    null id take part under their fingerprint; their component is null only if no
    row in it has an id. Repeated rows each get their row. Fewer ``parts`` make
    more and smaller anchors with more copies of each fingerprint, for very large
    corpora; results are the same.
    """
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    # A fingerprint stands for its rows; the fingerprint itself is the node, as it is never null.
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    links = close_links(distinct.select(F.col("fp").alias("id"), "fp"), max_bits, parts)
    groups = connected_components(links)
    known = distinct.join(groups, distinct["fp"] == groups["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))
    least = known.groupBy("group").agg(F.min("first").alias("component"))
    named = known.join(least, "group").select("fp", "component")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component")

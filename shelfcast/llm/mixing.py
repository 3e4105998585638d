"""A mix of sources in target proportions, drawn block by block.

The words of a source, its documents in a fixed order, form one stream that is
cut into blocks of a fixed length. A source's share of the mix is a number of
slots. Each output shard draws how many slots it takes from every source, and
the slots of a source go through a pseudorandom permutation of its blocks, pass
after pass, so every pass uses each block once. Blocks and slots then meet in a
join by source and block number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> list[float]:
    """The total dealt by weight, no share above ``most`` times its source's size.

    What a full source leaves over is dealt again among the others by weight. If
    the total is more than all sources can give, each gives its most.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size) at the given places: a Feistel network, walked until it lands inside."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask, out, todo = np.uint64((1 << half) - 1), index.astype("uint64"), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= size
    return out.astype("int64")


def _draw(slots: np.ndarray, take: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``take`` slots fall to each source: a multinomial draw that keeps the sources' totals.

    Source by source, the count is a normal variable with the mean and the variance
    of a draw without replacement, rounded and kept within what slots are left. This
    holds for any number of slots.
    """
    counts, left, take = np.zeros_like(slots), int(slots.sum()), int(take)
    for i, n in enumerate(map(int, slots)):
        others = left - n
        if left:
            share = n / left
            spread = math.sqrt(take * share * (others / left) * ((left - take) / max(1, left - 1)))
            counts[i] = min(max(round(rng.normal(take * share, spread)), take - others, 0), n, take)
        left, take = others, take - int(counts[i])
    return counts


def shard_counts(slots: np.ndarray, shard: int, shards: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First slot and number of slots that a shard takes from each source.

    Halves of the range of shards are drawn in turn down to the one asked for, so
    shards agree on their draws without seeing each other.
    """
    first, slots, lo, hi = np.zeros_like(slots), slots.copy(), 0, shards
    while hi - lo > 1:
        mid = (lo + hi) // 2
        left = _draw(slots, (mid - lo) * shard_slots, np.random.default_rng([seed, lo, hi]))
        if shard < mid:
            slots, hi = left, mid
        else:
            first, slots, lo = first + left, slots - left, mid
    return first, slots


def _starts(docs: DataFrame, per_chunk: int) -> DataFrame:
    """Each row's first word in its source's stream. Chunks of a source are summed before their sums are.

    Rows go to chunks by id. Those of an id that would fill a chunk of its own are spread by row.
    """
    n = docs.count()
    chunks = max(1, -(-n // per_chunk))
    common = docs.groupBy("id").count().where(F.col("count") > per_chunk).select(F.col("id").alias("common"), F.lit(True).alias("spread"))
    docs = (
        docs.join(common, docs["id"].eqNullSafe(common["common"]), "left")
        .withColumn("chunk", F.pmod(F.xxhash64("id", F.when(F.col("spread"), F.col("row"))), F.lit(chunks))).drop("common", "spread")
    )
    ahead = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = docs.groupBy("source", "chunk").agg(F.sum("size").alias("in_chunk")).withColumn("ahead", F.coalesce(F.sum("in_chunk").over(ahead), F.lit(0)))
    inside = Window.partitionBy("source", "chunk").orderBy("id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(sums.select("source", "chunk", "ahead"), ["source", "chunk"])
        .withColumn("start", F.col("ahead") + F.col("inside")).drop("chunk", "inside", "ahead")
    )


def mix(
    docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    block_words: int = 256, shard_slots: int = 1024, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
    row: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The spans of the mix, and one row per document.

    Spans have row, shard, slot, pass, skip and take: the document's words from
    ``skip`` on that stand at this slot of this shard. Documents have row, id,
    source, size, source_size and target. ``row`` tells input rows apart, so
    repeated ids are documents of their own; it is a new number unless a column of
    unique ones is given. Sources go by code point with null as
    the last one; their weights repeat. The mix has ``share`` times the size of
    all documents, and no source or document more than ``most`` (a whole number)
    times its own. Documents without words and a null source are
    documents and a source like any other; an empty table gives an empty mix.
    """
    number = F.monotonically_increasing_id() if row is None else row
    rows = docs.select(number.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("name"), size.cast("long").alias("size")).checkpoint()
    sources = sorted(rows.groupBy("name").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["name"] is None, r["name"] or ""))
    sizes = [r["size"] for r in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), most)
    schema = "source int, name string, source_size long, target double"
    table = docs.sparkSession.createDataFrame([(i, r["name"], r["size"], t) for i, (r, t) in enumerate(zip(sources, targets, strict=True))], schema)
    rows = rows.join(F.broadcast(table), rows["name"].eqNullSafe(table["name"])).select("row", "id", rows["name"].alias("source_name"), "source", "size", "source_size", "target")

    words = np.round(targets).astype("int64")
    # A pass over a source has its full blocks in permuted order, then the short last one.
    full, blocks = np.array(sizes, "int64") // block_words, -(-np.array(sizes, "int64") // block_words)
    passes = np.divide(words, np.maximum(sizes, 1)).astype("int64")
    rest = words - passes * np.array(sizes, "int64")
    slots = passes * blocks + -(-rest // block_words)
    shards = max(1, -(-int(slots.sum()) // shard_slots))
    padded = np.append(slots, shards * shard_slots - slots.sum())  # the last shards are not full

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, counts = shard_counts(padded, int(shard), shards, shard_slots, seed)
                at = 0
                for s in np.flatnonzero(counts[:-1]):
                    slot = np.arange(first[s], first[s] + counts[s])
                    turn, place = slot // blocks[s], slot % blocks[s]
                    block, inner = place.copy(), place < full[s]
                    for p in np.unique(turn):
                        now = inner & (turn == p)
                        block[now] = permuted(place[now], int(full[s]), seed * 1_000_003 + int(s) * 1_009 + int(p))
                    left = np.where(turn < passes[s], block_words, np.minimum(block_words, rest[s] - place * block_words))
                    yield pd.DataFrame({"shard": shard, "slot": at + np.arange(len(slot)), "source": s, "block": block, "pass": turn, "words": left})
                    at += len(slot)

    dealt = docs.sparkSession.range(shards).mapInPandas(deal, "shard long, slot long, source int, block long, pass long, words long")
    placed = _starts(rows.where("size > 0"), per_chunk=2_000)
    numbers = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    held = placed.select("row", "source", "start", "size", F.explode(numbers).alias("block"))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    # Both sides grow with the corpus, though the slots come from a short list of shards: never a broadcast.
    spans = (
        held.join(dealt.hint("merge"), ["source", "block"]).withColumns({"skip": begin - F.col("start"), "take": end - begin})
        .where("take > 0").select("row", "shard", "slot", "pass", "skip", "take")
    )
    return spans, rows.select("row", "id", F.col("source_name").alias("source"), "size", "source_size", "target")


@F.pandas_udf(StringType())
def words_at(texts: pd.Series, sizes: pd.Series, spans: pd.Series) -> pd.Series:
    """The parts of each text that its spans (skip, take) of words cover, in order; the whole text if they cover it."""

    def part(text: str, size: int, wanted: list) -> str:
        wanted = sorted((int(x["skip"]), int(x["take"])) for x in wanted)
        if sum(take for _, take in wanted) >= size:
            return text
        places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        out, end = [], -1
        for skip, take in wanted:
            if skip == end:
                out[-1] = (out[-1][0], places[skip + take - 1][1])
            else:
                out.append((places[skip][0], places[skip + take - 1][1]))
            end = skip + take
        return "\n".join(text[a:b] for a, b in out)

    return pd.Series([part(*x) for x in zip(texts, sizes, spans, strict=True)], dtype=object)


def mixed_documents(docs: DataFrame, size: Column, text_col: str = "text", **options) -> DataFrame:
    """The mix as documents: a row per document and pass with the words taken in it, and all other columns as they are.

    ``options`` are those of ``mix``. Rows that share an id, or have none, each get
    their own spans: the documents are written once with a number per row.
    """
    keys = [options.get("id_col", "doc_id"), options.get("source_col", "source")]
    # In a struct, the documents' columns keep clear of those that are added.
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), size.cast("long").alias("size"), F.monotonically_increasing_id().alias("row")).checkpoint()
    spans, _ = mix(numbered.select("row", F.col("size").alias("words"), *(F.col("doc")[k].alias(k) for k in keys)), F.col("words"), row=F.col("row"), **options)
    passes = spans.groupBy("row", "pass").agg(F.collect_list(F.struct("skip", "take")).alias("spans")).groupBy("row").agg(F.collect_list("spans").alias("passes"))
    taken = numbered.join(passes, "row").withColumn("spans", F.explode("passes"))
    text = words_at(F.col("doc")[text_col], F.col("size"), F.col("spans"))
    return taken.select(*((text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))

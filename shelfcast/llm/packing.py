"""Best-fit packing of token sequences by hierarchical rounds.

Every task packs its own pieces best-fit, longest first. Nearly full sequences
are done; the others go on as single items to the next round, in which fewer
tasks pack what is left of several. Only sequences still worth filling travel,
and a task never holds more than a set number of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Items that a task packs at a time, and about as many as a task of a later round gets.
ITEMS = 50_000
BIN = "size int, items array<bigint>, offsets array<int>"


#: Characters of a part of a text, and parts that are split into words at a time.
CHARACTERS = 100_000
PARTS = 64
#: White space that parts words like a single space does.
SPACES = str.maketrans("\t\n\r", "   ")
#: Words whose token ids a task keeps, and the most characters of such a word.
WORDS = 500_000
LONG_WORD = 100


def sections(text: str) -> Iterator[str]:
    """The text cut at single spaces, which have no tokens of their own, into parts of about ``CHARACTERS`` each."""
    start = 0
    while len(text) - start > CHARACTERS and (cut := text.find(" ", start + CHARACTERS)) >= 0:
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def encoded(tokenizer: Tokenizer, texts: Sequence[str], known: dict[str, bytes] | None = None) -> list[np.ndarray]:
    """Each text's token ids, from a tokenizer that never joins text across white space.

    So a word has the same ids wherever it stands, and goes through the tokenizer once.
    ``known`` holds the ids of words met before; it is emptied when it has grown large.
    """
    known = {} if known is None else known
    parts = [(at, part) for at, text in enumerate(texts) for part in sections(text)]
    found = [[] for _ in texts]
    for lo in range(0, len(parts), PARTS):
        some = [(at, part.translate(SPACES).split(" ")) for at, part in parts[lo : lo + PARTS]]
        if len(known) > WORDS:
            known.clear()
        new = list(set().union(*(words for _, words in some)).difference(known))
        ids = tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((word, np.array(own.ids, "<u4").tobytes()) for word, own in zip(new, ids, strict=True))
        for at, words in some:
            found[at].append(b"".join(map(known.__getitem__, words)))
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
    return [np.frombuffer(b"".join(own), "<u4") for own in found]


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Columns id, piece, start, length, ids_crc32 and ids (little-endian 32-bit token ids; null without ``keep_ids``).

    Each text ends with ``end_id``, so null and empty texts have that one token. A
    document longer than ``capacity`` is cut into full pieces and a last one.
    ``definition`` is the tokenizer's JSON text, sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark's tasks use all cores already; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, end, known = Tokenizer.from_str(shared.value), np.array([end_id], "<u4"), {}
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part, out = batch.slice(lo, 256), []
                for key, ids in enumerate(encoded(tokenizer, [text or "" for text in part.column(1).to_pylist()], known)):
                    ids = np.concatenate((ids, end))
                    for i in range(0, len(ids), capacity):
                        own = ids[i : i + capacity].tobytes()
                        out.append((key, i // capacity, i, len(own) // 4, crc32(own), own if keep_ids else None))
                key, *columns = zip(*out, strict=True)
                arrays = [part.column(0).take(pa.array(key)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.select(id_col).dtypes[0][1]
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: each item, largest first, goes where it leaves the least room."""
    bins, open_by_room, rooms = [], [[] for _ in range(capacity + 1)], 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        open_by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _pack(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held, n = [*held, batch], n + len(batch)
            if n >= ITEMS:
                yield merged(pd.concat(held))
                held, n = [], 0
        if n:
            yield merged(pd.concat(held))

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        """Each bin's items in a row, with their places in it."""
        sizes, items, offsets = rows["size"].to_numpy(), rows["items"].tolist(), rows["offsets"].tolist()
        out = []
        for held in best_fit(sizes, capacity):
            begins = np.cumsum(sizes[held]) - sizes[held]
            out.append((int(sizes[held].sum()), np.concatenate([items[i] for i in held]), np.concatenate([offsets[i] + at for i, at in zip(held, begins, strict=True)])))
        return pd.DataFrame(out, columns=["size", "items", "offsets"])

    return pack


def assign_sequences(pieces: DataFrame, capacity: int = 2048, nearly_full: float = 0.99) -> DataFrame:
    """Columns item, sequence_id and offset for pieces given as item (a unique number) and length.

    Lengths are from 1 to ``capacity``. Sequences have no gaps. Rounds end when
    one task holds all that is left, or when a round no longer saves a hundredth
    of it: then too few pieces are small enough to fill the rest. Pieces are dealt by
    a hash of their number first, so that long and short ones meet however they lie.
    """
    tasks = max(1, -(-pieces.count() // ITEMS))
    bins = pieces.repartition(tasks, F.xxhash64("item")).select(F.col("length").cast("int").alias("size"), F.array(F.col("item").cast("long")).alias("items"), F.array(F.lit(0)).alias("offsets"))
    done, left = [], None
    while True:
        packed = bins.mapInPandas(_pack(capacity), BIN).checkpoint()
        full = F.col("size") >= int(nearly_full * capacity)
        before, left, tasks = left, packed.where(~full).count(), packed.rdd.getNumPartitions()
        if tasks == 1 or (before is not None and left > 0.99 * before) or left == 0:
            done.append(packed)
            break
        done.append(packed.where(full))
        bins = packed.where(~full).repartition(max(1, min(tasks // 4, -(-left // ITEMS))))
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    numbered = sequences.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = numbered.select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("m"))
    return placed.select(F.col("m.items").alias("item"), "sequence_id", F.col("m.offsets").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each piece's place: id, piece, start, length, ids_crc32, sequence_id and offset.

    Repeated ids are documents of their own. The checksum is of the piece's ids as
    little-endian 32-bit numbers.
    """
    pieces = token_pieces(docs, definition, capacity, id_col=id_col, text_col=text_col, keep_ids=False)
    pieces = pieces.drop("ids").withColumn("item", F.monotonically_increasing_id()).checkpoint()
    placed = pieces.join(assign_sequences(pieces, capacity), "item")
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(pieces: DataFrame, assigned: DataFrame) -> DataFrame:
    """Columns sequence_id and ids: the token ids of every sequence, its pieces joined in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.join(assigned, "item").groupBy("sequence_id").agg(whole.alias("ids"))

"""License notices in text, found by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words. A block matches a template if it
holds at least the threshold's share of the template's distinct words. Blocks
and templates meet only on each template's rarest words, as counted over the
whole corpus: a match must hold one of them (prefix filter), must be large
enough (length filter), and from the rarest shared word on, both must have enough
words left in the order of rarity (position filter). What remains is compared in full.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every ASCII character but digits and small letters separates words.
SEPARATE = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else 32 for c in range(256))


@dataclass(frozen=True)
class Template:
    """A notice to look for. ``phrase`` asks for its words in sequence, and for all of them."""

    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @property
    def needed(self) -> int:
        n = len(set(self.words))
        return n if self.phrase else max(1, math.ceil(self.threshold * n - 1e-9))


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

NOTICES = (
    Template("apache", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", threshold=1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
)

MATCH = "struct<start:bigint,label:string,phrase:boolean,containment:double,places:array<bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, A-Z in lower case, a-z and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").lower().translate(SEPARATE).split()


def word_counts(docs: DataFrame, vocabulary: Iterable[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each word of a given small vocabulary stands in all texts."""
    vocabulary = frozenset(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch.iloc[:, 0]:
                seen.update(filter(vocabulary.__contains__, words_of(text)))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    found = docs.select(text_col).mapInPandas(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class BlockJoin:
    """The templates indexed by their rarest words, and the join of one text's blocks with them."""

    def __init__(self, templates: Iterable[Template], counts: dict[bytes, int], stride: int):
        self.stride = stride
        self.rare: dict[bytes, list[tuple[Template, frozenset, int]]] = defaultdict(list)
        templates, longest = list(templates), 1
        order = sorted({w for t in templates for w in t.words}, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        for t in templates:
            ranked = sorted(set(t.words), key=self.rank.__getitem__)
            longest = max(longest, len(t.words))
            for at, word in enumerate(ranked[: len(ranked) - t.needed + 1]):
                self.rare[word].append((t, frozenset(ranked), at))
        self.reach = stride + longest - 1

    def matches(self, words: list[bytes]) -> Iterator[tuple]:
        if self.rare.keys().isdisjoint(words):
            return
        spots: dict[int, set[bytes]] = defaultdict(set)
        for i, word in enumerate(words):
            if word in self.rare:
                for block in range(max(0, -(-(i - self.reach + 1) // self.stride)), i // self.stride + 1):
                    spots[block].add(word)
        for block, shared in sorted(spots.items()):
            start = block * self.stride
            held, met = set(words[start : start + self.reach]), set()
            ranks = sorted(self.rank[w] for w in held if w in self.rank)
            # The first word that brings a template up is the rarest one that it shares with the block.
            for word, (t, wanted, at) in ((w, x) for w in sorted(shared, key=self.rank.__getitem__) for x in self.rare[w]):
                if t in met:
                    continue
                met.add(t)
                if len(held) < t.needed or min(len(wanted) - at, len(ranks) - bisect_left(ranks, self.rank[word])) < t.needed:
                    continue
                if (n := len(wanted & held)) >= t.needed:
                    places = list(self._places(words, t.words, start)) if t.phrase else None
                    if places is None or places:
                        yield start, t.label, t.phrase, n / len(wanted), places

    def _places(self, words: list[bytes], phrase: list[bytes], start: int) -> Iterator[int]:
        """Where the phrase begins among the block's first ``stride`` words, which no other block begins with."""
        for i in range(start, min(start + self.stride, len(words) - len(phrase) + 1)):
            if words[i] == phrase[0] and words[i : i + len(phrase)] == phrase:
                yield i


def find_notices(docs: DataFrame, templates: Iterable[Template], text_col: str = "text", stride: int = 64) -> DataFrame:
    """The rows with two more columns: ``n_words`` and ``matches``, an array of MATCH.

    ``start`` is a matching block's first word, counted from 0. A block begins at
    every ``stride`` words and reaches into the next by the longest template, so
    a notice lies whole in one. ``places`` has the words at which a phrase begins,
    each once. The templates are a curated list, small enough for every task. A
    null text counts as an empty one, and an empty text has no match. Existing
    columns named ``n_words`` or ``matches`` are replaced.
    """
    templates = [t for t in templates if t.words]
    join = BlockJoin(templates, word_counts(docs, {w for t in templates for w in t.words}, text_col), stride)

    @F.pandas_udf(f"struct<n_words:bigint,matches:array<{MATCH}>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        split = [words_of(x) for x in texts]
        names = ("start", "label", "phrase", "containment", "places")
        found = [[dict(zip(names, m, strict=True)) for m in join.matches(words)] for words in split]
        return pd.DataFrame({"n_words": [len(x) for x in split], "matches": found})

    scanned = docs.withColumn("matches", scan(F.col(text_col)))
    return scanned.withColumns({"n_words": F.col("matches.n_words"), "matches": F.col("matches.matches")})


def license_report(
    docs: DataFrame, phrases: Iterable[Template] = PHRASES, notices: Iterable[Template] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row with its word count, phrase places, labels and score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    phrases alone, ``labels`` and ``score`` (the largest containment found, else
    0) about the notices too. Labels are distinct, sorted and joined by commas.
    """
    found = find_notices(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), (*phrases, *notices))
    whole = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    places = F.flatten(F.transform(whole, lambda m: m["places"]))
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(whole).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )

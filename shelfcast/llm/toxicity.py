"""Toxicity scores of texts whose abusive words may be disguised.

Spellings such as ``1d10t``, ``i d i o t`` or ``idiooot`` are read as a noisy
channel: every character stands for one of several letters, or for none. A
Viterbi search through that lattice finds the likeliest reading under a letter
trigram model counted over the whole corpus. Words that labelled toxic texts use
more often than others then give the evidence for the restored text's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.logistic import Logistic, fit_logistic

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Letters that digits and symbols are used for. ``*`` hides any letter.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": LETTERS,
}
#: Classes of the letter model: 0 between words, 1 to 26 for a to z, 27 for other letters.
CLASSES = 28

SPACED = re.compile(r"(?<!\w)[a-z0-9@$!*]([ .\-_])[a-z0-9@$!*](?:\1[a-z0-9@$!*])+(?!\w)")
DISGUISE = re.compile(r"[0-9@$!|+(*]|([a-z])\1\1")
MIXED = re.compile(r"[a-z0-9@$!|+(*]+")
WORDS = re.compile(r"[^\W\d_]+")
#: Likelihood ratio that a word needs; chance alone gives it to one in a hundred thousand.
SURE = 20.0
#: Runs without spaces that a task remembers the words of.
KNOWN = 60_000
#: Words and word starts that a task adds up before it passes them on.
KEYS = 300_000
DECORATION = "!*$|+("
#: Letters up to which spaced ones are tried as one word where no known word is longer.
LONGEST = 24
#: A common word is one that more than one in this many texts have.
COMMON = 1_000
#: The cost of a word not being a common one, as one in a hundred is.
RARE = math.log(100)


def _class_table() -> np.ndarray:
    table = np.array([27 if chr(c).isalpha() else 0 for c in range(0x250)], "int64")
    for i, letter in enumerate(LETTERS):
        table[ord(letter)] = table[ord(letter.upper())] = i + 1
    return table


def letter_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each letter follows each pair of letters in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, total = _class_table(), np.zeros(CLASSES**3, "int64")
        for batch in batches:
            for text in batch.iloc[:, 0]:
                points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), "<u4")
                kinds = table[np.minimum(points, len(table) - 1)]
                total += np.bincount((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    counts = np.zeros(CLASSES**3)
    for r in docs.select(text_col).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r["gram"]] = r["n"]
    return counts.reshape((CLASSES,) * 3)


State, Path = tuple[int, int], tuple[float, str]


class Restorer:
    """Reads disguised words by the letter model, and parts spaced ones with the help of common words' costs.

    ``longest`` is the length of the longest word that matters among spaced letters.
    """

    def __init__(self, counts: np.ndarray, common: dict[str, float] | None = None, longest: int = 0):
        self.common, self.longest = common or {}, max(longest, LONGEST)
        pairs = counts.sum(axis=0, keepdims=True)
        smooth = (pairs + 0.5) / (pairs + 0.5).sum(axis=2, keepdims=True)
        self.cost = -np.log((counts + 2 * smooth) / (counts.sum(axis=2, keepdims=True) + 2))
        self.cost = self.cost.tolist()

    def _letters(self, best: dict[State, Path], char: str, n: int) -> dict[State, Path]:
        """The cheapest paths after ``n`` equal characters, by their last two letters."""
        letters = READINGS.get(char, char)
        lengths = (n,) if n == 1 or (n == 2 and char in LETTERS) else (1, 2)
        reached: dict[State, Path] = {}
        for (a, b), (cost, text) in best.items():
            for letter in letters:
                c = ord(letter) - 96
                x, y, total = a, b, cost
                for length in range(1, lengths[-1] + 1):
                    total, x, y = total + self.cost[x][y][c], y, c
                    if length in lengths and (total, text + letter * length) < reached.get((x, y), (math.inf, "")):
                        reached[x, y] = (total, text + letter * length)
        return reached

    def word(self, token: str) -> str:
        """The likeliest reading of one disguised word; equal costs go to the first in the alphabet."""
        best = {(0, 0): (0.0, "")}
        for m in re.finditer(r"(.)\1*", token):
            best = self._letters(best, m[0][0], len(m[0]))
        return min((cost + self.cost[a][b][0], text) for (a, b), (cost, text) in best.items())[1]

    def words(self, letters: str) -> list[str]:
        """The likeliest words that a run of letters is made of.

        A common word costs as its frequency says, another one what the letter model
        says, with the gap after it, and RARE. Of equal letters a word takes one, two or all.
        """
        ends = [0] * len(letters)
        for m in re.finditer(r"(.)\1*", letters):
            ends[m.start() : m.end()] = [m.end()] * len(m[0])
        best: list[tuple[float, int, str]] = [(0.0, 0, ""), *[(math.inf, 0, "")] * len(letters)]
        for start in range(len(letters)):
            at, paths = start, {(0, 0): (0.0, "")}
            for _ in range(self.longest):
                if at == len(letters):
                    break
                for to in sorted({at + 1, min(at + 2, ends[at]), ends[at]}):
                    reached = self._letters(paths, letters[at], to - at)
                    cost, word = min((min(RARE + cost + self.cost[a][b][0], self.common.get(text, math.inf)), text) for (a, b), (cost, text) in reached.items())
                    best[to] = min(best[to], (best[start][0] + cost, start, word))
                at, paths = ends[at], reached
        found, at = [], len(letters)
        while at:
            _, at, word = best[at]
            found.append(word)
        return found[::-1]

    def _read(self, match: re.Match) -> str:
        token = match[0].rstrip(DECORATION).lstrip(DECORATION.replace("$", ""))
        return self.word(token) if re.search("[a-z]", token) and DISGUISE.search(token) else match[0]

    def chunk(self, chunk: str) -> list[str]:
        """The words of a run of small letters and other characters without spaces, restored."""
        return WORDS.findall(MIXED.sub(self._read, chunk) if DISGUISE.search(chunk) else chunk)

    def spaced(self, text: str) -> list[str]:
        """The words whose letters stand apart."""
        return [w for m in SPACED.finditer(text) for w in self.words(m[0][::2])]


def evidence_keys(word: str) -> list[str]:
    """What a word is remembered by: itself, and its first letters for longer forms of it."""
    return [word, *(word[:n] + "-" for n in range(5, min(len(word), 12)))]


@dataclass(frozen=True)
class ToxicityModel:
    """The letter model, log odds by word and word start, costs of common words, and the weights of a text's evidence."""

    letters: np.ndarray
    odds: dict[str, float]
    common: dict[str, float]
    final: Logistic | None = None

    @property
    def longest(self) -> int:
        return max(map(len, (*self.odds, *self.common)), default=0)

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """Per text: its three strongest words, the sum of the ten strongest, how many of these are strong, and its length."""
        restorer, rows = Restorer(self.letters, self.common, self.longest), []
        odds = lambda words: [(w, x) for w in words if (x := max(map(self.odds.get, evidence_keys(w), repeat(0.0)))) > 0]
        known: dict[str, list[tuple[str, float]]] = {}
        for text in texts:
            text = (text or "").lower()
            chunks = set(text.split())
            if len(known) > KNOWN:
                known.clear()
            for chunk in chunks:
                if chunk not in known:
                    known[chunk] = odds(restorer.chunk(chunk))
            found = dict(x for chunk in chunks if known[chunk] for x in known[chunk])
            found.update(odds(restorer.spaced(text)))
            values = sorted(found.values(), reverse=True)
            rows.append((*(values + [0.0] * 3)[:3], sum(values[:10]), sum(x > 2 for x in values[:10]), math.log1p(len(chunks))))
        return np.array(rows, float).reshape(len(rows), 6)


def _sample(marks: DataFrame, docs: DataFrame, most: int) -> DataFrame:
    """Text and label of the documents that ``marks`` names, or of a share by id hash that has about ``most``.

    ``marks`` has id, toxic and the number of documents with the id. Ids are drawn
    first, so the drawn ones are few enough to broadcast and no text is shuffled.
    """
    n = marks.agg(F.sum("n")).first()[0] or 0
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000))
    drawn = marks if n <= most else marks.where(draw < int(1_000_000 * most / n))
    return docs.join(F.broadcast(drawn.drop("n")), "id").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most_rows: int = 30_000) -> ToxicityModel:
    """A model of the rows that ``labels`` has an id and a 0 or 1 for.

    Letters are counted over all texts. About three quarters of the labelled rows
    give the log odds of words, the rest weigh the evidence; each part is a sample
    of about ``most_rows`` by hash if it has more. Every word with enough evidence
    counts, and every common one helps to part spaced letters. Without toxic rows
    nothing counts as evidence.
    """
    letters = letter_counts(docs, text_col)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)").dropna().distinct()
    marks = named.groupBy("id").agg(F.count("*").alias("n")).join(marks, "id").checkpoint()
    part = F.pmod(F.xxhash64("id"), F.lit(4))
    counted, weighed = _sample(marks.where(part > 0), named, most_rows), _sample(marks.where(part == 0), named, most_rows)

    table = lambda seen, toxic: pd.DataFrame({"word": list(seen), "toxic": toxic, "n": list(seen.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, seen = Restorer(letters), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                text = (text or "").lower()
                words = set(restorer.spaced(text)).union(*map(restorer.chunk, set(text.split())))
                seen[toxic].update({k for w in words for k in evidence_keys(w)})
                if len(seen[toxic]) > KEYS:
                    yield table(seen[toxic], toxic)
                    seen[toxic].clear()
        yield from (table(seen[toxic], toxic) for toxic in (0, 1) if seen[toxic])

    sizes = {r["toxic"]: r["count"] for r in counted.groupBy("toxic").count().collect()}
    bad, good = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0))
    # The lower end of the log odds' 90 % interval, so that a few chance hits of a rare word weigh little.
    doubt = 1.64 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    odds = F.log((F.col("bad") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (sizes.get(0, 0) + 1)) - doubt
    rate = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    term = lambda seen, share: F.when(seen > 0, seen * F.log(seen / ((F.col("bad") + F.col("good")) * share))).otherwise(0.0)
    chance = 2 * (term(F.col("bad"), rate) + term(F.col("good"), 1 - rate))
    seen = (
        counted.mapInPandas(count, "word string, toxic int, n long")
        .groupBy("word").agg(bad.alias("bad"), good.alias("good"), F.sum("n").alias("n"))
        .withColumn("sure", chance > SURE).where("sure or n > 1").checkpoint()
    )
    strong = {r["word"]: r["odds"] for r in seen.where("sure").withColumn("odds", odds).where("odds > 0.5").select("word", "odds").collect()}
    whole = seen.where(~F.col("word").endswith("-"))
    total = whole.agg(F.sum("n")).first()[0]
    common = {r["word"]: math.log(total / r["n"]) for r in whole.where(F.col("n") * COMMON > sum(sizes.values())).select("word", "n").collect()}
    model = ToxicityModel(letters, strong, common)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(model.evidence(batch["text"])), "toxic": batch["toxic"]})

    rows = weighed.mapInPandas(weigh, "x array<double>, toxic int").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), 6)
    return ToxicityModel(letters, model.odds, common, fit_logistic(x, rows["toxic"].to_numpy(), ridge=0.1))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that the text is toxic. Null texts count as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.final.probability(model.evidence(texts)))

    return score(text)

"""Text quality by co-training of two views of a page.

One classifier sees a text's characters, the other its metadata: language,
source, size and layout. Each labels the unlabelled texts that it is most sure of
for the other to learn from, over several rounds. All unlabelled texts take part:
tasks add up what a Newton step needs, and only the sums reach the driver. In the
end both are calibrated together on labelled texts that neither has learned from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.logistic import Logistic, fit_logistic

CONTENT, NAMED, LAYOUT = 256, 16, 7
WIDTHS = {"content": CONTENT, "metadata": 2 * NAMED + LAYOUT}
#: Log odds are told apart in steps of one in so many.
CELLS = 64
#: Parts that the sums of a Newton step are added up in.
PARTS = 16


def content_view(text: str) -> np.ndarray:
    """Square roots of the shares of hashed pairs of neighbouring characters."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4").astype("uint64")
    pairs = (points[:-1] * np.uint64(0x9E3779B1) + points[1:]) * np.uint64(0x85EBCA6B) % np.uint64(2**32) >> np.uint64(24)
    return np.sqrt(np.bincount(pairs.astype("int64"), minlength=CONTENT) / len(pairs))


def metadata_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Hashed language and source, size, lines, how far the text compresses, and its share of capitals and repeated lines."""
    named = np.zeros(2 * NAMED)
    for i, value in enumerate((lang, source)):
        named[i * NAMED + zlib.crc32(str(value).encode()) % NAMED] = 1
    raw, lines = text.encode("utf-8", "replace"), text.split("\n")
    words, size = text.split(), max(1, len(text))
    layout = (
        np.log1p(len(text)), np.log1p(len(lines)), np.log1p(len(text) / len(lines)), len(zlib.compress(raw, 1)) / max(64, len(raw)),
        sum(map(str.isupper, words)) / max(1, len(words)), 1 - len(set(lines)) / len(lines), len(words) / size,
    )
    return np.concatenate((named, layout))


def _views(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = [x or "" for x in rows["text"]]
    content = np.array([content_view(x) for x in texts]).reshape(-1, CONTENT)
    return content, np.array([metadata_view(*x) for x in zip(texts, rows["lang"], rows["source"], strict=True)]).reshape(-1, 2 * NAMED + LAYOUT)


@dataclass(frozen=True)
class PageQuality:
    """Both views' classifiers and their common calibration."""

    content: Logistic
    metadata: Logistic
    final: Logistic

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: content, metadata and combined probability of good quality."""
        logits = np.column_stack((self.content.logit(content), self.metadata.logit(metadata)))
        return np.column_stack((self.content.probability(content), self.metadata.probability(metadata), self.final.probability(np.clip(logits, -20, 20))))


@dataclass(frozen=True)
class Hint:
    """What one view passes on to the other in a round: bad up to the cell ``low`` of its log odds, good from ``high`` on."""

    model: Logistic
    low: float
    high: float


def _cells(model: Logistic, x: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(model.logit(x), -35, 35) * CELLS).astype("int64")


def _told(x: np.ndarray, hints: Sequence[Hint]) -> np.ndarray:
    """The label that the hints give each row, the first one that gives any; -1 for none."""
    told = np.full(len(x), -1)
    for hint in hints:
        cell = _cells(hint.model, x)
        told = np.where(told >= 0, told, np.where(cell <= hint.low, 0, np.where(cell >= hint.high, 1, -1)))
    return told


def _read(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(b"".join(batch[name]), "float16").reshape(len(batch), width).astype("float32") for name, width in WIDTHS.items())


def _surest(rows: DataFrame, models: Sequence[Logistic], hints: Sequence[Sequence[Hint]], wanted: tuple[float, float]) -> list[Hint]:
    """For each view the cells that hold the ``wanted`` numbers of surely bad and good rows, of those that it hasn't passed on."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, x in enumerate(_read(batch)):
                cell, n = np.unique(_cells(models[i], x[_told(x, hints[i]) < 0]), return_counts=True)
                yield pd.DataFrame({"view": np.full(len(cell), i), "cell": cell, "n": n})

    found = rows.mapInPandas(count, "view long, cell long, n long").groupBy("view", "cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")
    out = []
    for i, model in enumerate(models):
        cells, n = (found.loc[found["view"] == i, name].to_numpy() for name in ("cell", "n"))
        reach = lambda n, most: min(int(np.searchsorted(n.cumsum(), most)), len(n) - 1)
        # A row counts as bad or good only on its own side of even odds, so equal rows are never split.
        low = min(cells[reach(n, wanted[0])], -1) if len(n) and wanted[0] >= 1 else -np.inf
        high = max(cells[::-1][reach(n[::-1], wanted[1])], 1) if len(n) and wanted[1] >= 1 else np.inf
        out.append(Hint(model, low, high))
    return out


def _newton_sums(model: Logistic, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and curvature of the rows' log likelihood, one behind the other."""
    z = np.column_stack((np.clip((x - model.mean) / model.scale, -5, 5), np.ones(len(x))))
    p = 1 / (1 + np.exp(-np.clip(z @ model.weights, -35, 35)))
    return np.concatenate((z.T @ (y - p), ((z * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ z).ravel()))


def _told_sums(rows: DataFrame, models: Sequence[Logistic], hints: Sequence[Sequence[Hint]]) -> list[np.ndarray]:
    """The Newton sums of both views' models over all rows that the other view has passed on."""
    ends = np.cumsum([(w + 1) * (w + 2) for w in WIDTHS.values()])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ends[-1])
        for batch in batches:
            views = _read(batch)
            for i, own in enumerate(np.split(total, ends[:-1])):
                told = _told(views[1 - i], hints[1 - i])
                own += _newton_sums(models[i], views[i][told >= 0], told[told >= 0])
        yield pd.DataFrame({"part": range(PARTS), "sums": [x.tobytes() for x in np.array_split(total, PARTS)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"], batch["sums"], strict=True):
                total[part] = total.get(part, 0.0) + np.frombuffer(sums)
        if total:
            yield pd.DataFrame({"part": list(total), "sums": [x.tobytes() for x in total.values()]})

    kind = "part long, sums binary"
    parts = {r["part"]: bytes(r["sums"]) for r in rows.mapInPandas(add, kind).repartition(PARTS, "part").mapInPandas(merge, kind).collect()}
    return np.split(np.frombuffer(b"".join(parts[i] for i in range(PARTS))), ends[:-1]) if parts else [np.zeros(n) for n in np.diff(ends, prepend=0)]


def co_train(views: Sequence[np.ndarray], labels: np.ndarray, unlabelled: DataFrame, rounds: int = 4, share: float = 0.05, steps: int = 3) -> PageQuality:
    """The model from the views of labelled rows, and a table with those of the unlabelled ones.

    Every fifth labelled row is kept for the calibration. In each round a view
    passes on the ``share`` of the unlabelled rows that it is surest of, with good
    and bad ones in the labels' proportion, and both views take ``steps`` Newton
    steps. All unlabelled rows together weigh as much as the labelled ones at
    most, so labels aren't drowned by a large table.
    """
    calibrate = np.arange(len(labels)) % 5 == 0
    known, y = [x[~calibrate] for x in views], labels[~calibrate]
    models, hints = [fit_logistic(x, y, ridge=3.0) for x in known], [[], []]
    free = unlabelled.count() if len(y) else 0
    for _ in range(rounds if free else 0):
        wanted = share * free * (1 - y.mean()), share * free * y.mean()
        for own, hint in zip(hints, _surest(unlabelled, models, hints, wanted), strict=True):
            own.append(hint)
        for _ in range(steps):
            for i, told in enumerate(_told_sums(unlabelled, models, hints)):
                model, n = models[i], len(models[i].weights)
                sums = _newton_sums(model, known[i], y) + min(1.0, len(y) / free) * told
                penalty = np.append(np.full(n - 1, 3.0), 1e-6)
                step = np.linalg.solve(sums[n:].reshape(n, n) + np.diag(penalty), sums[:n] - penalty * model.weights)
                models[i] = replace(model, weights=model.weights + step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12)))
    logits = np.column_stack([m.logit(x[calibrate]) for m, x in zip(models, views, strict=True)])
    return PageQuality(*models, fit_logistic(np.clip(logits, -20, 20), labels[calibrate]))


def page_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """One row per input row: id, content_score, metadata_score and score, the probability of good quality.

    ``docs`` has the columns text, lang and source. The classifiers learn from
    about ``most_rows`` labelled rows, picked by id hash if there are more, and from
    all unlabelled ones; every row is scored. Of two labels for an id the lower one
    counts. Nulls are values like any other, a null text counts as an empty one.
    Without labels all scores are one half.
    """
    rows = docs.select(F.col(id_col).alias("id"), "text", "lang", "source")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").dropna().groupBy("id").agg(F.min("label").alias("label"))

    @F.pandas_udf("struct<content:binary,metadata:binary>")
    def view(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        found = _views(pd.DataFrame({"text": text, "lang": lang, "source": source}))
        return pd.DataFrame({name: [x.tobytes() for x in own.astype("float16")] for name, own in zip(WIDTHS, found, strict=True)})

    # Texts are read once; all rounds and the scores use their views.
    seen = rows.select("id", view("text", "lang", "source").alias("v")).select("id", "v.*").join(marks, "id", "left").checkpoint()
    labelled = seen.where("label is not null")
    share = min(1.0, most_rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1_000_000)) < int(1_000_000 * share))
    # In an order of its own, so that the calibration rows do not depend on how rows arrive.
    sample = drawn.select(*WIDTHS, "label").toPandas().sort_values([*WIDTHS, "label"])
    model = co_train(_read(sample), sample["label"].to_numpy("float64"), seen.where("label is null").select(*WIDTHS))

    @F.pandas_udf("struct<content_score:double,metadata_score:double,score:double>")
    def score(content: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        found = model.scores(*_read(pd.DataFrame({"content": content, "metadata": metadata})))
        return pd.DataFrame(found, columns=["content_score", "metadata_score", "score"])

    return seen.select(F.col("id").alias(id_col), score(*WIDTHS).alias("s")).select(id_col, "s.*")

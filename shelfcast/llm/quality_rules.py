"""Quality rules over text: a table of thresholds compiled into one projection.

All measures are built-in column expressions, so a scan with the rules is one
narrow stage without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import once, spaced_words

SYMBOL = "[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on be at by this are from or an a "
    "le la les de des du et en un une que qui dans pour sur par au avec ne pas "
    "der die das und ist von mit den dem ein eine zu auf nicht für sich "
    "el los las y del una por con para se no su al como más"
).split()


@dataclass(frozen=True)
class Threshold:
    """A measure and the closed range that a good text has it in; None leaves an end open."""

    measure: str
    low: float | None = None
    high: float | None = None

    def failed(self, measures: Column) -> Column:
        value, out = measures[self.measure], F.lit(False)
        if self.low is not None:
            out = out | (value < self.low)
        if self.high is not None:
            out = out | (value > self.high)
        return F.coalesce(out, F.lit(False))


#: Texts outside any of these ranges are too short or repeat themselves.
BASE_RULES = (
    Threshold("n_words", low=20),
    Threshold("repeat_percent", high=30),
)

#: Layout, symbols and function words. A measure is null where it has no meaning, and then passes.
STYLE_RULES = (
    Threshold("mean_word_chars", low=2, high=15),
    Threshold("symbols_per_word", high=0.3),
    Threshold("stop_word_share", low=0.01),
    Threshold("shouted_share", high=0.5),
    Threshold("dup_line_share", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def starts_of_repeats(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeats = once(once(ordered, starts_of_repeats), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(once(hashes, count))


def _counts(text: Column) -> Column:
    """The counts of a text that is not null, as one struct."""

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            once(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            F.regexp_count(text, F.lit(r"[\p{L}&&\P{IsLatin}]+")).alias("n_other_script"),
            F.regexp_count(text, F.lit(r"\b\p{Lu}{2,}\b")).alias("n_shouted"),
        )

    return once(spaced_words(text), of)


def _measures(c: Column) -> Column:
    """The counts with the ratios that rules are about; a ratio without words or lines is null."""
    words = F.nullif(c["n_words"], F.lit(0))
    return F.struct(
        *(c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
        c["lines"]["dup"].cast("long").alias("n_dup_lines"),
        (100 * c["n_repeat_words"] / words).alias("repeat_percent"),
        (c["word_chars"] / words).alias("mean_word_chars"),
        (c["n_symbols"] / words).alias("symbols_per_word"),
        # The stop words are those of languages in Latin script.
        F.when(2 * c["n_other_script"] <= words, c["n_stop_words"] / words).alias("stop_word_share"),
        (c["n_shouted"] / words).alias("shouted_share"),
        (c["lines"]["dup"] / F.nullif(c["lines"]["all"], F.lit(0))).alias("dup_line_share"),
    )


def verdict(text: Column, rules: tuple[Threshold, ...] = STYLE_RULES) -> Column:
    """A struct of the text's measures and the names of those outside their range."""
    failed = lambda m: F.array_compact(F.array(*(F.when(r.failed(m), F.lit(r.measure)) for r in (*BASE_RULES, *rules))))
    judge = lambda m: F.struct(m.alias("measures"), failed(m).alias("failed"))
    return once(once(_counts(F.coalesce(text, F.lit(""))), _measures), judge)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Threshold, ...] = STYLE_RULES) -> DataFrame:
    """One row per input row with its counts, ratios and verdicts.

    ``base_failed`` is the verdict of BASE_RULES, ``failed_rules`` names every
    measure outside its range, and ``kept`` is true if there is none. A null
    text counts as an empty one and fails for its length. Repeated rows each get
    their own row; columns other than the id and the text are ignored. Equal
    windows are found by their 64-bit hashes.
    """
    judged = docs.select(F.col(id_col), verdict(F.col(text_col), rules).alias("_v"))
    base = F.arrays_overlap("_v.failed", F.array(*(F.lit(r.measure) for r in BASE_RULES)))
    return judged.select(id_col, "_v.measures.*", base.alias("base_failed"), F.col("_v.failed").alias("failed_rules"), (F.size("_v.failed") == 0).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes all rules, with all their columns."""
    return docs.where(F.size(verdict(F.col(text_col))["failed"]) == 0)

"""Quality rules: a table of thresholds compiled into one projection over each text.

Every measure is a Column expression, so the verdicts need neither a shuffle nor
a user function.  A word is a run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.functions.common import let

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "it",
    "der", "die", "das", "und", "den", "von", "mit", "ist", "ein", "eine", "nicht", "zu",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "dans", "pour", "est",
    "el", "los", "las", "y", "en", "de", "por", "con", "una", "para", "se", "del",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when its measure lies between ``least`` and ``most``, both included."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Base rules decide ``base_failed``; the others decide among the documents that pass them.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_ratio", most=0.5))
RULES = (
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    # By characters: in a text of few lines, one short line said twice is a large share of the lines.
    Rule("dup_line_char_ratio", most=0.3),
)


def _repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Windows are compared by their 64-bit hashes.  Sorting (hash, position) pairs
    brings equal windows together, which keeps very long texts near-linear.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(pairs: Column) -> Column:
        def start(p: Column, k: Column) -> Column:
            return F.when((p.hash == F.get(pairs, k - 1).hash) | (p.hash == F.get(pairs, k + 1).hash), p.at)

        starts = F.transform(pairs, start)
        return F.array_sort(F.filter(starts, lambda p: p.isNotNull()))

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(pairs, repeated_starts), covered)
        )

    windows = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))
    return let(F.slice(windows, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0))), count)


def _word_measures(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def _line_measures(lines: Column) -> Column:
    def characters(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda total, line: total + F.length(line))

    def measured(distinct: Column) -> Column:
        repeated = F.size(lines) - F.size(distinct)
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            repeated.cast("long").alias("n_dup_lines"),
            characters(lines).alias("line_chars"),
            F.when(repeated == 0, 0).otherwise(characters(lines) - characters(distinct)).alias("dup_line_chars"),
        )

    return let(F.array_distinct(lines), measured)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measures(text: Column) -> dict[str, Column]:
    """Counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "words": let(words, _word_measures),
        "lines": let(lines, _line_measures),
        "word_chars": _without(text, SPACES).cast("long"),
        "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
    }


def _passes(rules: tuple[Rule, ...]) -> Column:
    verdict = F.lit(True)
    for rule in rules:
        value = F.coalesce(F.col(rule.measure), F.lit(0.0))
        if rule.least is not None:
            verdict = verdict & (value >= rule.least)
        if rule.most is not None:
            verdict = verdict & (value <= rule.most)
    return verdict


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base_rules: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """``row`` (the document as it was), ``doc_id``, every measure, ``base_failed`` and ``kept``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"))
    measured = rows.withColumns(measures(F.col("row")[text_col])).select(
        "row", "doc_id", "words.*", "lines.*", "word_chars", "n_symbols"
    )
    ratios = measured.withColumns({
        "repeat_ratio": F.try_divide("n_repeat_words", "n_words"),
        "mean_word_chars": F.try_divide("word_chars", "n_words"),
        "symbol_ratio": F.try_divide("n_symbols", "n_words"),
        "stop_word_ratio": F.try_divide("n_stop_words", "n_words"),
        "dup_line_ratio": F.try_divide("n_dup_lines", "n_lines"),
        "dup_line_char_ratio": F.try_divide("dup_line_chars", "line_chars"),
    })
    base_failed = ~_passes(base_rules)
    return ratios.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & _passes(rules))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, all columns as they were."""
    return judge(docs, id_col, text_col).where("kept").select("row.*")

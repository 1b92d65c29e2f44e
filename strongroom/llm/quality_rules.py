"""Rule-based document quality: one threshold table, compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.words import SPACES, bind, split_words

#: Frequent function words of English, German, French and Spanish, as inside a sentence.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "des", "für", "nicht", "ein", "eine",
    "le", "la", "les", "de", "et", "un", "une", "du", "est", "que", "dans", "pour", "pas", "sur",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "se", "del", "no", "al", "su",
)

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A document passes if the ratio lies within the bounds (inclusive)."""

    ratio: str
    least: float
    most: float


RULES = (
    Rule("chars_per_word", 2, 25),
    Rule("symbols_per_word", 0, 0.2),
    Rule("capital_share", 0, 0.5),
    Rule("stop_word_share", 0.01, 0.9),
    Rule("repeated_line_share", 0, 0.3),
)


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of five words; empty for texts without two such runs."""
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) > WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))),
    ).otherwise(F.array().cast("array<bigint>")))


def _repeated_words(windows: Column) -> Column:
    """How many words lie inside windows that occur twice or more."""

    def count(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x["hash"] == F.get(ordered, k)["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        starts = F.array_sort(F.transform(repeated, lambda x: x["start"]))
        empty = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, empty, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")))["n"]

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    # Only documents with a repeated window pay for sorting them.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(ordered, count))


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Counts, ratios and a verdict per document.

    Returns the id, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `base_failed`, `kept`, each rule's ratio and `failed_rules`.
    `base_failed` holds for documents under 10 words or with over 20 % of their words
    in repeated five-word windows; `kept` also needs every rule to hold. A NULL or
    empty text has no words and fails; its ratios are 0. Repeated rows are judged
    alike, other columns are ignored. Windows are compared by 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col), text.alias("text"), split_words(F.col(text_col), SPACES).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    kept_chars = lambda others: F.length(F.regexp_replace("text", others, ""))
    counted = split.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        kept_chars(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bind(_window_hashes(F.col("words")), _repeated_words).cast("long").alias("n_repeat_words"),
        kept_chars(r"\P{Lu}+").alias("capitals"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).alias("stop_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    ratios = counted.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        share("word_chars", "n_words").alias("chars_per_word"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("capitals", "word_chars").alias("capital_share"),
        share("stop_words", "n_words").alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"))
    passed = reduce(lambda a, b: a & b, (F.col(r.ratio).between(r.least, r.most) for r in rules), F.lit(True))
    failed = F.array_compact(F.array(*(F.when(~F.col(r.ratio).between(r.least, r.most), r.ratio) for r in rules), F.lit(None).cast("string")))
    return ratios.select("*", (~F.col("base_failed") & passed).alias("kept"), failed.alias("failed_rules"))

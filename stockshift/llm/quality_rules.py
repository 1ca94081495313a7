"""Quality rules: a threshold table compiled into one Spark projection.

``RULES`` lists ratios of text measures with the range a document must keep to.
``measures`` turns a text column into those measures with built-in functions
only, and ``rule_columns`` compiles the table into one condition per rule, so a
whole run is a single scan with no shuffle and no user function.

Nulls, empties and repeats: a null text has no words; a ratio without a
denominator passes its rule; texts without words fail the minimum length.
Repeated rows are judged one by one, and other columns play no part.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm.texts import GAP_PATTERN, WORD_PATTERN, table

WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch,
# Polish, Swedish and Turkish. They count with a capital
# first letter and with punctuation around them; a text set in capitals has none.
STOP_WORDS = (
    "the of and to in is that for it with as was on be at by this are or from an not have has but "
    "der die das und zu den von mit ist im ein eine nicht auf sich des dem für als auch "
    "le la les des du et un une en est que qui dans pour pas par sur au avec ce "
    "el los las de y que una por con para del se no su es al lo como más "
    "il di che è per non sono della gli si o em um uma não os ao het een van dat niet zijn "
    "w i na nie jest że do to och att det som är på bir ve bu için ile"
).split()
STOP_WORD_FORMS = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS if len(w) > 1)]
# Text in another script takes more bytes a character; the list has no words for it.
MOST_LATIN_BYTES = 1.4
PUNCTUATION = ".,;:!?\"'()[]{}«»„“”‘’…¿¡"


class Rule(NamedTuple):
    """``measure / per`` must lie between ``least`` and ``most``; None leaves that side open.

    The rule holds only for documents with at least ``from_per`` of ``per``.
    """

    name: str
    measure: str
    per: str | None
    least: float | None
    most: float | None
    from_per: int = 0


RULES = [
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.2),
    # In fewer than 50 words, 2 percent is less than one word, and clean texts may well have none.
    Rule("stop_words", "n_stop_words", "n_latin_words", 0.02, None, from_per=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
]


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of five that occurs twice or more in the array.

    Windows are compared by a 64-bit hash. Sorting (hash, position) puts equal
    windows side by side; each repeated one adds the words that the previous
    repeated window hasn't covered yet. Texts without repeats stop at the hashes.
    """
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
        lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(WINDOW)]),
    )

    def covered(h: Column) -> Column:
        def spread(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
            repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
            at = F.sort_array(F.transform(repeated, lambda x: x["at"]))
            return _bind(at, lambda p: F.aggregate(
                p,
                F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda s, x: F.struct((s["n"] + F.least(F.lit(WINDOW), x - s["last"])).alias("n"), x.alias("last")),
                lambda s: s["n"],
            ))

        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bind(ordered, spread))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bind(hashes, covered)).cast("long")


def measures(text: Column) -> Column:
    """A struct of the counts that the rules are made of, all long."""
    text = F.coalesce(text, F.lit(""))
    counts = lambda words, lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.btrim(w, F.lit(PUNCTUATION)).isin(STOP_WORD_FORMS))).cast("long").alias("n_stop_words"),
        F.when(F.octet_length(text) <= MOST_LATIN_BYTES * F.length(text), F.size(words)).otherwise(0).cast("long").alias("n_latin_words"),
    )
    words = F.filter(F.split(text, GAP_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind(F.struct(words.alias("words"), lines.alias("lines")), lambda x: counts(x["words"], x["lines"]))


def rule_columns(found: Column, rules: list[Rule] = RULES) -> dict[str, Column]:
    """One boolean column per rule, true where the document breaks it."""
    columns = {}
    for rule in rules:
        ratio = found[rule.measure].cast("double")
        if rule.per:
            ratio = F.try_divide(ratio, found[rule.per].cast("double"))
        broken = F.lit(False)
        if rule.least is not None:
            broken = broken | (ratio < rule.least)
        if rule.most is not None:
            broken = broken | (ratio > rule.most)
        if rule.from_per:
            broken = broken & (found[rule.per] >= rule.from_per)
        columns[rule.name] = F.coalesce(broken, F.lit(False))
    return columns


def base_failed(found: Column) -> Column:
    """Too short, or too large a share of repeated five-word windows."""
    return (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])


def judge(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``row`` (all columns of the document), ``found`` (its measures), ``base_failed`` and ``broken`` (names of broken rules)."""
    found = F.col("found")
    broken = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rule_columns(found, rules).items()]))
    # Going through explode keeps later filters from being merged with the measures and repeating them.
    return (
        documents.select(F.struct("*").alias("row"), F.explode(F.array(measures(documents["text"]))).alias("found"))
        .select("row", "found", base_failed(found).alias("base_failed"), broken.alias("broken"))
    )


def passes(text: Column, rules: list[Rule] = RULES) -> Column:
    """Whether a text breaks no rule; one expression, so that a filter measures each text once."""

    def verdict(found: Column) -> Column:
        return ~reduce(Column.__or__, rule_columns(found, rules).values(), base_failed(found))

    return _bind(measures(text), verdict)


def keep_good(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``documents``, with their own columns, that break no rule."""
    return documents.filter(passes(documents["text"], rules))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether the rules keep it, with the names of the rules it breaks."""
    return judge(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id",
        *[f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"),
        "broken",
    )

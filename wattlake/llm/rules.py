"""Quality rules applied as a short-circuit cascade.

Every rule's cost and rejection rate are estimated on the first rows of the table,
then rules run in falling order of rejections per second, and a document meets a rule
only if it passed those before. The order changes the work, never the verdict.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_ROWS = 1000  # for the estimates only


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than blanks (null and blank texts: none)."""
    found = F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    return F.when(F.coalesce(F.btrim(text, F.lit(BLANKS)), F.lit("")) == "", F.array().cast("array<string>")).otherwise(found)


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text."""
    windows = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW)))))

    def covered(keyed: Column) -> Column:
        last = F.size(keyed) - 1
        twice = F.filter(keyed, lambda w, k: (
            ((k > 0) & (keyed[F.greatest(k - 1, F.lit(0))]["h"] == w["h"]))
            | ((k < last) & (keyed[F.least(k + 1, last)]["h"] == w["h"]))))
        starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, at: F.struct((at + WINDOW).alias("end"), (a["n"] + at + WINDOW - F.greatest(a["end"], at)).alias("n")),
            lambda a: a["n"])

    def count(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(F.sort_array(F.transform(
            h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), covered))

    return F.coalesce(let(windows, count), F.lit(0)).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """Counts that the rules compare, all long; 0 for null texts."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.coalesce(F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")), F.lit(0)).cast("long"),
        "n_dup_lines": F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def document_rules(m: dict[str, Column], text: Column) -> list[Rule]:
    """Rules for prose: too short, repetitive, symbols instead of text, mostly capitals."""
    capitals = F.char_length(F.regexp_replace(text, r"\P{Lu}+", ""))
    return [
        Rule("few_words", m["n_words"] < 10),
        Rule("repetition", 100 * m["n_repeat_words"] > 20 * m["n_words"]),
        Rule("symbols", 10 * m["n_symbols"] > m["n_words"]),
        Rule("capitals", 10 * F.coalesce(capitals, F.lit(0)) > 4 * m["word_chars"]),
    ]


def by_worth(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by falling rejections per second of work, as seen on the table's first rows."""
    def seconds(column: Column) -> tuple[float, list]:
        start = time.perf_counter()
        found = docs.select(column.alias("x")).take(rows)
        return time.perf_counter() - start, found

    worth = {}
    for rule in rules:
        seconds(rule.rejects)  # compiles the expression
        cost, found = seconds(rule.rejects)
        worth[rule.name] = sum(bool(r.x) for r in found) / max(cost, 1e-6)
    return sorted(rules, key=lambda r: -worth[r.name])


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a row, in the order given; null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the measures of each document."""
    split = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    return split.select("doc_id", "text", *(c.alias(n) for n, c in measures(F.col("text"), F.col("words")).items()))


def judge(docs: DataFrame) -> DataFrame:
    """Measures of every document, whether a basic rule (``few_words``, ``repetition``)
    fails it, and whether it passes all rules. Null texts count as empty and fail."""
    measured = measure(docs)
    rules = document_rules({c: F.col(c) for c in measured.columns[2:]}, F.col("text"))
    basic = [r.rejects for r in rules if r.name in ("few_words", "repetition")]
    return measured.select("doc_id", *measured.columns[2:], (basic[0] | basic[1]).alias("base_failed"),
                           rejected_by(by_worth(measured, rules)).isNull().alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns.

    Each measure is computed only for documents that reach a rule that needs it.
    """
    text = F.col("text")
    split = docs.select("text", words_of(text).alias("words"))
    order = [r.name for r in by_worth(split, document_rules(measures(text, F.col("words")), text))]

    def verdict(words: Column) -> Column:
        rules = {r.name: r for r in document_rules(measures(text, words), text)}
        return rejected_by([rules[name] for name in order])

    return docs.where(let(words_of(text), verdict).isNull())

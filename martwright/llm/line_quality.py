"""Cleaning documents line by line, and rejecting those of which too little is left.

Every line is judged on its own: whether it ends like a sentence, whether it is a menu, and
whether it is boilerplate (notices, shouting, strings of signs, or a line seen before). Lines
that fail are removed. A document that loses too much of its text that way was no running text
to begin with, and is rejected whole. Documents that are very short or repeat themselves are
rejected as well.

Everything is one projection with built-in functions, so nothing is shuffled and a text of any
length costs time in proportion to its words (a sort of its word windows at most).
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
# Most words, in percent, that may lie in repeated windows.
MOST_REPEATED = 20
# Least share of the text, in percent of the characters in its lines, that clean lines must hold.
LEAST_CLEAN = 60

# What ends a sentence, and what may follow it.
SENTENCE_ENDS = ".!?:;…。！？؟।"
CLOSING = "\"'”’»)]"
# A line of text that was wrapped has a sentence end or a comma some words before its end.
WRAPPED = r"[.!?,;:。！？，、؟।]\s+\S+(\s+\S+){6}"
# Signs that stand alone between the entries of a menu or a path of links.
SEPARATORS = ("|", "»", "›", "·", "•", ">", "/")
# Notices that pages carry whatever they are about.
BOILERPLATE = (
    r"(?i)\b(cookies?\b.{0,40}\b(accept|consent|policy|settings|use)|(accept|use)\b.{0,20}\bcookies"
    r"|enable javascript|all rights reserved|privacy policy|terms of (use|service)"
    r"|subscribe to our|sign up for our|click here to|log ?in to (your|continue)|share (this )?on (facebook|twitter|x\b)"
    r"|skip to (main )?content|lorem ipsum)"
)
# Longer lines (in characters) that mention such a notice are text about it.
LONGEST_NOTICE = 200


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words between white space; none for null."""
    for sign in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(sign), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def _covered(windows: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more."""

    def repeated(by_hash: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(by_hash, at)["hash"] == x["hash"], F.lit(False))
        return F.filter(by_hash, lambda x, i: same(x, i - 1) | same(x, i + 1))

    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    starts = F.sort_array(F.transform(bind(placed, repeated), lambda x: x["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["words"] + F.least(F.lit(WINDOW), at + WINDOW - done["end"])).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda done: done["words"],
    )


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of five words found at least twice in the same text.

    Windows are compared by 64-bit hashes.
    """

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    distinct = lambda found: F.size(F.array_distinct(found)) == F.size(found)
    counted = bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: bind(windows(hashes), lambda found: F.when(distinct(found), 0).otherwise(_covered(found))),
    )
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def count_signs(text: Column, signs: str) -> Column:
    """How many characters of ``text`` are one of ``signs``."""
    return F.length(text) - F.length(F.translate(text, signs, ""))


def line_passes(line: Column) -> Column:
    """Whether a line with words is running text."""
    n_words = F.size(F.split(line, " "))
    last = F.right(F.rtrim(line, F.lit(WHITE_SPACE + CLOSING)), F.lit(1))
    sentence = last.isin(*SENTENCE_ENDS) | line.rlike(WRAPPED)
    gaps = sum((F.size(F.split(line, f" [{sign}]")) - 1 for sign in SEPARATORS[1:]), F.size(F.split(line, r" \|")) - 1)
    separated = functools.reduce(operator.or_, (F.contains(line, F.lit(f" {sign}")) for sign in SEPARATORS))
    menu = separated & (gaps * 5 > n_words)
    notice = (F.length(line) <= LONGEST_NOTICE) & line.rlike(BOILERPLATE)
    shouting = (F.upper(line) == line) & (F.lower(line) != line) & (n_words >= 3)
    return sentence & ~menu & ~shouting & ~notice


def judge(documents: DataFrame, column: str = "text") -> DataFrame:
    """``documents`` with the cleaned text, what was counted in the original, and the verdict.

    New columns: ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, signs of
    markup and tables; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words in
    repeated windows; ``base_failed``, for texts too short or too repetitive; ``clean_text``, the
    lines that pass; and ``kept``. Input columns of these names are replaced. A null text has no
    words and is rejected; repeated rows are judged alike.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    with_words = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""

    def verdict(words: Column, lines: Column) -> Column:
        def final(counted: Column, clean: Column) -> Column:
            enough = F.length(clean) * 100 >= F.length(F.array_join(lines, "\n")) * LEAST_CLEAN
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
            failed = (counted["n_words"] < LEAST_WORDS) | (
                counted["n_repeat_words"] * 100 > counted["n_words"] * MOST_REPEATED
            )
            return F.struct(
                *(counted[name].cast("long").alias(name) for name in names),
                failed.alias("base_failed"),
                clean.alias("clean_text"),
                (~failed & enough).alias("kept"),
            )

        different = F.array_distinct(lines)
        counted = F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            count_signs(text, SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(different)).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

        def without_failures(c: Column) -> Column:
            # Most documents have no such signs, and none of their lines need counting.
            signs = lambda line: (c["n_symbols"] > 0) & (count_signs(line, SYMBOLS) * 10 > F.length(line))
            return F.array_join(F.filter(different, lambda line: line_passes(line) & ~signs(line)), "\n")

        return bind(counted, lambda c: bind(without_failures(c), lambda clean: final(c, clean)))

    lines = F.filter(F.split(text, "\n"), with_words)
    judged = bind(words_of(text), lambda w: bind(lines, lambda found: verdict(w, found)))
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")
    others = [c for c in documents.columns if c not in new]
    # A generator keeps the optimiser from computing the whole struct again for each of its fields.
    return documents.select(*others, F.inline(F.array(judged)))

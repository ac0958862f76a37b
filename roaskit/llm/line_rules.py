"""Line-first cleaning: drop bad lines, then documents that lose too much.

Each line is judged on its own: navigation bars, short lines without closing
punctuation (menus, link lists), shouting, symbol noise and boilerplate phrases
fail. Failed lines are removed, and a document whose lost
lines held too many of its words is rejected. A few whole-text measures reject
documents that are too short or repeat themselves. Everything runs as DataFrame
operations within a row, whatever the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.llm.columns import bound

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Words of the windows that show repeated text.
WINDOW = 8
#: Characters that navigation bars put between their entries.
BARS = "|»›·•"
#: Phrases of page furniture; a line of fewer characters than SHORT_LINE with one of them fails.
SHORT_LINE = 80
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "sign up", "log in", "read more", "click here", "share this",
)
#: The end of a finished sentence, with any quotation marks and brackets that close after it.
CLOSED = r"""[.!?…‽。．｡！？؟۔।॥։።][\s\p{Pe}\p{Pf}\p{Pi}"'*_]*$"""
#: A line of fewer words, and fewer characters than SHORT_LINE, fails unless it is closed. Prose wrapped
#: at the usual widths has more words a line, and text written without spaces more characters.
FEW_WORDS = 8


def words_of(text: Column) -> Column:
    """The words of a text, separated by ASCII white space."""
    return F.filter(F.split(text, SPACE, -1), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text.

    Windows are told apart by 64-bit hashes, sorted with their places; each place
    of a repeated window then adds the words that the place before did not cover.
    """
    size = F.size(words)

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(placed, lambda p: bound(
            F.array_sort(F.transform(F.filter(p, lambda x, i: (
                F.get(p, i + 1)["h"].eqNullSafe(x["h"]) | F.get(p, i - 1)["h"].eqNullSafe(x["h"]))), lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda total, x: total + x)))

    windows = F.transform(F.sequence(F.lit(1), size - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(size <= WINDOW, 0).otherwise(bound(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, unfinished, shouting, symbol noise or boilerplate.

    Most lines are long running text without any of the characters in question, so
    their length and one search for those settle them; the counts are only taken for
    the others.
    """
    words = F.regexp_count(line, F.lit(WORD))
    bars = F.regexp_count(line, F.lit(f"[{BARS}]"))
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    symbols = F.length(F.regexp_replace(line, r"[^#*$%&|<>]+", ""))
    furniture = (F.length(line) < SHORT_LINE) & (
        F.lower(line).rlike("|".join(BOILERPLATE)) | (~line.rlike(CLOSED) & (words < FEW_WORDS)))
    noise = (
        ((bars >= 3) & (3 * bars >= words)) | ((words >= 3) & (symbols > words))
        | ((letters >= 20) & (10 * capitals > 7 * letters))
    )
    return furniture | (line.rlike(rf"[{BARS}#*$%&<>]|\p{{Lu}}\p{{Lu}}") & noise)


def measures(text: Column) -> Column:
    """The whole-text measures and the text left after line cleaning, as one struct.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words, lost_words (words of failed
    lines) and cleaned. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def measured(words: Column, lines: Column, kept: Column) -> Column:
        count = F.size(words).cast("long")
        return F.struct(
            count.alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            (count - F.regexp_count(kept, F.lit(WORD))).alias("lost_words"),
            kept.alias("cleaned"))

    return bound(words_of(text), lambda words: bound(lines, lambda lines: bound(
        F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n"),
        lambda kept: measured(words, lines, kept))))


def judged(documents: DataFrame, fewest_words: int = 20, most_repeated: int = 30, most_lost: int = 50) -> DataFrame:
    """(doc_id, text measures, base_failed, kept, cleaned) for each row of ``documents`` (doc_id, text).

    base_failed marks texts with fewer than ``fewest_words`` words or over
    ``most_repeated`` percent of them in repeated windows. kept is false for those
    and for texts whose failed lines held over ``most_lost`` percent of the words.
    """
    measured = documents.select("doc_id", F.inline(F.array(measures(F.col("text")))))
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (100 * F.col("lost_words") <= most_lost * F.col("n_words")))

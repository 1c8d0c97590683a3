"""Counts that describe a text's quality, as built-in expressions that need no shuffle.

Words are separated by ASCII white space. A null text has none, and all its counts are 0.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    concat,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from harvestlens.llm.frames import let, text_or_empty

REPEAT_WINDOW = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"


def n_words(text: Column) -> Column:
    return size(_split_words(text))


def word_chars(text: Column) -> Column:
    """The code points in words."""
    return length(array_join(_split_words(text), ""))


def n_symbols(text: Column) -> Column:
    return regexp_count(text, lit("[#*$%&|<>]"))


def n_letterless_words(text: Column) -> Column:
    return regexp_count(
        concat(lit(" "), text),
        lit(
            rf"[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])"
        ),
    )


def n_capitals(text: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}"))


def n_lines(text: Column) -> Column:
    """The lines with a word."""
    return size(_split_nonblank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """The lines with a word that equal an earlier line."""
    return let(
        _split_nonblank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    )


def n_repeat_words(text: Column) -> Column:
    """The words in windows of five that the text holds twice or more, the first time included."""
    return let(
        _split_words(text),
        lambda words: when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    )


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_letterless_words": n_letterless_words,
    "n_capitals": n_capitals,
    "n_lines": n_lines,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


def measure(name: str) -> Column:
    """The named measure of the column `text`."""
    return MEASURES[name](text_or_empty()).cast("long")


def with_measures(docs: DataFrame, *names: str) -> DataFrame:
    return docs.withColumns({name: measure(name) for name in names})


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != "")


def _count_repeated_words(words: Column) -> Column:
    """Hashes show that most texts repeat no window. Only the others have their windows spelled out and sorted."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    covered = let(
        let(sort_array(transform(starts, window)), _find_repeated_starts),
        _count_covered_words,
    )
    return when(
        size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW, covered
    ).otherwise(0)


def _find_repeated_starts(windows: Column) -> Column:
    def equals_neighbour(window: Column, place: Column) -> Column:
        return window["words"].isin(
            get(windows, place - 1)["words"], get(windows, place + 1)["words"]
        )

    return sort_array(F.filter(windows, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    added = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(added, lit(0), lambda total, more: total + more)

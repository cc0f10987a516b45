"""Text statistics as Spark expressions. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
)

from offerlens.llm.documents import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"

# Pack each word trigram into a bigint (hash in the high bits, position in the low), which sorts much faster than strings.
_SORTED_HASHES_SQL = """
sort_array(transform(
    slice(words, 3, size(words)), (third, at) -> shiftleft(bigint(hash(words[at], words[at + 1], third)), 32) | at
))
"""

# Expand trigrams that share a hash back into words, and sort them so that duplicates are adjacent.
_CANDIDATE_WINDOWS_SQL = """
sort_array(transform(
    transform(
        filter(hashes, (own, i) ->
            shiftright(own ^ get(hashes, i - 1), 32) = 0 OR shiftright(own ^ get(hashes, i + 1), 32) = 0),
        own -> int(own & 2147483647)),
    at -> named_struct('first', words[at], 'second', words[at + 1], 'third', words[at + 2], 'at', at)
))
"""

_REPEATED_WORD_COUNT_SQL = """
size(array_distinct(flatten(transform(
    filter(sequence(0, size(windows)), i -> CASE WHEN i > 0 AND i < size(windows) THEN
        windows[i].third = windows[i - 1].third
        AND windows[i].second = windows[i - 1].second
        AND windows[i].first = windows[i - 1].first END),
    i -> array(windows[i].at, windows[i].at + 1, windows[i].at + 2,
               windows[i - 1].at, windows[i - 1].at + 1, windows[i - 1].at + 2)
))))
"""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words in `text`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def count_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, clamping the denominator to at least 1 so that 0 / 0 gives 0."""
    return col(numerator) / greatest(denominator, lit(1))


def compute_text_counts(
    documents: DataFrame,
    passthrough_columns: Mapping[str, Column],
    char_patterns: Mapping[str, str],
) -> DataFrame:
    """Return `passthrough_columns` and the following counts over each row's `text`, all 0 if it is null or empty.

    n_words, word_chars  number of words, and total code points in those words
    n_lines              lines containing at least one word
    n_dup_lines          those lines that duplicate an earlier line
    n_repeat_words       words in a trigram that occurs more than once, including its first occurrence

    `char_patterns` maps additional output column names to regexes whose matching characters are counted.
    """
    tokenized = documents.select(
        struct(
            *(column.alias(name) for name, column in passthrough_columns.items())
        ).alias("carried"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        *(
            regexp_count(text_or_empty(), lit(pattern)).alias(name)
            for name, pattern in char_patterns.items()
        ),
    )
    with_trigrams = tokenized.withColumn("hashes", expr(_SORTED_HASHES_SQL)).withColumn(
        "windows", expr(_CANDIDATE_WINDOWS_SQL)
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(_REPEATED_WORD_COUNT_SQL),
        **{name: col(name) for name in char_patterns},
    }
    return with_trigrams.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )

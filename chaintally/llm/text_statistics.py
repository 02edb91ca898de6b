"""Text statistics for quality rules, computed with Spark's built-in functions and without a shuffle."""

from pyspark.sql import DataFrame

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = r"\\x20\\x09-\\x0D"

# Features that learned rules can apply thresholds to.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def with_statistics(df: DataFrame) -> DataFrame:
    """Add counts derived from `text`, the `FEATURES` columns and `base_failed`. Null text is treated as empty.

    Words are delimited by ASCII whitespace. The counts are `n_words`, `word_chars` (code points in words),
    `n_symbols` (any of #*$%&|<>), `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines equal to an earlier one),
    `n_repeat_words` (words in any trigram that occurs more than once), `n_distinct_words`, `n_capitals` and
    `n_digits`. A text fails the base checks if it is too short or too repetitive.
    """
    tokenized = _with_columns_evaluated_once(
        df,
        words=f"array_remove(split(coalesce(text, ''), '[{_SPACE}]'), '')",
        lines=f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE '[^{_SPACE}]')",
    )
    with_counts = _with_columns_evaluated_once(
        _with_repeated_trigrams(tokenized),
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=_count_chars("[#*$%&|<>]"),
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        # Each repeated trigram counts only the words that don't overlap the previous one.
        n_repeat_words="""aggregate(
            transform(repeated, (place, i) -> least(place - get(repeated, i - 1), 3)), 0L, (total, n) -> total + n)""",
        n_distinct_words="bigint(size(array_distinct(words)))",
        n_capitals=_count_chars("[A-Z]"),
        n_digits=_count_chars("[0-9]"),
    )
    return with_counts.drop(
        "words", "lines", "place_mask", "keys", "suspects", "repeated"
    ).selectExpr(
        "*",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
    )


def _count_chars(ascii_class: str) -> str:
    return f"bigint(coalesce(octet_length(text) - octet_length(regexp_replace(text, '{ascii_class}+', '')), 0))"


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add `repeated`, the ascending positions of the word trigrams that occur more than once.

    Sorting numbers is far cheaper than sorting strings, so each trigram is first hashed, with its position packed
    into the low bits. Only trigrams with a duplicate hash are then compared as strings.
    """
    trigram_at = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    # The coalesce marks the elements as non-nullable, which lets Spark sort them as primitives.
    sort_key = f"coalesce(xxhash64({trigram_at('i')}) & ~place_mask | i, 0)"
    same_hash = "(key ^ get(keys, i {} 1)) & ~place_mask = 0".format
    same_words = "suspect.words = get(suspects, i {} 1).words".format
    df = _with_columns_evaluated_once(
        df, place_mask="shiftleft(1L, length(bin(size(words)))) - 1"
    )
    df = _with_columns_evaluated_once(
        df,
        keys=f"sort_array(transform(array_repeat(0, size(words) - 2), (zero, i) -> {sort_key}))",
    )
    df = _with_columns_evaluated_once(
        df,
        suspects=f"""sort_array(transform(
            transform(filter(keys, (key, i) -> {same_hash("-")} OR {same_hash("+")}), key -> int(key & place_mask)),
            place -> struct(concat_ws(' ', {trigram_at("place")}) AS words, place AS place)))""",
    )
    return _with_columns_evaluated_once(
        df,
        repeated=f"sort_array(filter(suspects, (suspect, i) -> {same_words('-')} OR {same_words('+')}).place)",
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer would inline a plain projection into downstream filters and lambdas, where it is re-evaluated for
    every element. Wrapping the expressions in a generator prevents this.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline_outer(array(struct({fields})))")

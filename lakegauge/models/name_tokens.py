"""Tokenize free text into per-cell arrays and extract features with one row per token.

Spark generates code for row-level expressions but interprets higher-order array functions, so the
arrays hold only the attributes that neighbouring tokens need as context.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.arrays import prefix_scan

# Addresses and codes containing a digit, such as AB-123, are single tokens and never entities.
_CODE_PATTERN = r"(?<![\w.-])(?=[\w./:+-]{0,80}?[0-9_@])\w++(?:[.@/:+-]++\w++)*+"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:['’-][\p{L}\p{M}]{2,}+)*+"
_SPACED_TOKEN_PATTERN = rf"\s*+(?:{_CODE_PATTERN}|{_WORD_PATTERN}|\S)"
_SHORT_PHRASE_PATTERN = r"\A(?:\s*+[\p{L}\p{M}.&'’-]++){1,4}+\s*+\z"
_NUMBER, _INITIAL, _MARK = "9", "A.", "."
_SHAPE_PATTERNS = {
    _NUMBER: r"[\p{N}_@]",
    _INITIAL: r"\A[\p{Lu}\p{Ll}]\z",
    "AA": r"\A\p{Lu}\P{Ll}*+\z",
    "Aa": r"\A\p{Lu}",
    "aa": r"\A\p{Ll}",
    "xx": r"\p{L}",
}
_UNKNOWN, _EDGE = "<?>", "<>"
_MAX_UNKNOWN_RUN = 4
_DROPOUT_ONE_IN = 5


def has_word(value: Column) -> Column:
    """Check whether a text contains a word, ignoring isolated letters, codes and addresses."""
    without_codes = F.when(
        value.rlike("[0-9_@]"), F.regexp_replace(value, _CODE_PATTERN, "")
    ).otherwise(value)
    return value.rlike(r"\p{L}") & without_codes.rlike(r"\p{L}[\p{L}\p{M}]|\p{Lo}")


def is_short_phrase(value: Column) -> Column:
    """Check whether a text has few enough words to be a standalone name."""
    return value.rlike(_SHORT_PHRASE_PATTERN)


def tokenize_cells(cells: DataFrame) -> DataFrame:
    """Add the `tokens` of each `value`, their end offsets (`ends`), `shapes` and lowercase `words`.

    `spaced` holds each token with its leading whitespace.
    """

    def get_shape(token: Column) -> Column:
        shape_matches = (
            F.when(token.rlike(pattern), name)
            for name, pattern in _SHAPE_PATTERNS.items()
        )
        fast_path = F.when(token.rlike(r"\A[a-z]{2,}+\z"), "aa")
        return F.coalesce(fast_path, *shape_matches, F.lit(_MARK))

    spaced_tokens = F.regexp_extract_all(
        "value", F.lit(rf"\G{_SPACED_TOKEN_PATTERN}"), 0
    )
    return (
        cells.withColumn("spaced", spaced_tokens)
        .withColumn(
            "ends",
            prefix_scan(
                F.transform("spaced", lambda token: F.length(token)), operator.add
            ),
        )
        .withColumn(
            "tokens",
            F.transform("spaced", lambda token: F.ltrim(token, F.lit(" \t\n\v\f\r"))),
        )
        .withColumn("shapes", F.transform("tokens", get_shape))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
    )


def token_start(pos: Column) -> Column:
    """Return the zero-based start offset, in code points, of the token at `pos`."""
    return F.col("ends")[pos] - F.length(F.col("tokens")[pos])


def is_word(pos: Column) -> Column:
    """Check whether the token at `pos` is a word or an initial, and so can begin or end a name."""
    return ~F.col("shapes")[pos].isin(_NUMBER, _MARK)


def is_name_connector(pos: Column) -> Column:
    """Check whether the token at `pos` is punctuation that can appear inside a name."""
    token = F.col("tokens")[pos]
    follows_initial = F.get("shapes", pos - 1).eqNullSafe(_INITIAL)
    return (token == "&") | ((token == ".") & follows_initial)


def explode_tokens(
    cells: DataFrame, known_words: list[str], is_blurred: Column
) -> DataFrame:
    """Explode cells into one row per token, in order, with the context columns that `terms` needs.

    `cells` must come from `tokenize_cells` and have a `column_kind`. The `at` column is the token's
    index in the cell's arrays.

    Context features map words outside `known_words` to the same unknown token. Where `is_blurred`
    is true, word dropout also masks some known words to simulate an unfamiliar vocabulary.
    """

    def to_context_token(word: Column, pos: Column) -> Column:
        bucket = F.hash(word, pos, F.size("words")) % _DROPOUT_ONE_IN
        is_dropped = is_blurred & (bucket == 0) & is_word(pos)
        masked_word = F.when(word.isNotNull() & ~is_dropped, word).otherwise(_UNKNOWN)
        return F.when(F.col("shapes")[pos] == _NUMBER, _NUMBER).otherwise(masked_word)

    def find_nearest_known(step: int) -> Column:
        positions = (
            pos + step * distance for distance in range(1, _MAX_UNKNOWN_RUN + 1)
        )
        return F.coalesce(
            *(F.when(~F.get("known", k).eqNullSafe(_UNKNOWN), k) for k in positions)
        )

    pos = F.col("at")
    letter_case = F.concat_ws(
        "", F.col("value").rlike(r"\p{Lu}"), F.col("value").rlike(r"\p{Ll}")
    )
    context = {
        **{f"near{i}": _get_or_sentinel("known", pos + (i - 2)) for i in range(5)},
        **{f"shape{i}": _get_or_sentinel("shapes", pos + (i - 1)) for i in range(3)},
        **{
            f"left{i}": _get_or_sentinel("known", F.col("left_at") - i)
            for i in range(3)
        },
        **{
            f"right{i}": _get_or_sentinel("known", F.col("right_at") + i)
            for i in range(3)
        },
    }
    return (
        cells.withColumns(
            {
                "known": F.transform(
                    _mask_unknown_words(known_words), to_context_token
                ),
                "case": letter_case,
            }
        )
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .filter(pos.isNotNull())
        .withColumns(
            {"left_at": find_nearest_known(-1), "right_at": find_nearest_known(1)}
        )
        .withColumns(context)
    )


def terms() -> list[Column]:
    """Build the hashed features for a token row from `explode_tokens`."""
    window = {i - 2: F.col(f"near{i}") for i in range(5)}
    shapes, left, right = (
        [F.col(f"{prefix}{i}") for i in range(3)]
        for prefix in ("shape", "left", "right")
    )
    spelling = [window[0], F.col("case"), shapes[1]]
    column_kind = F.col("column_kind")
    templates = [
        [F.col("word")],
        spelling,
        [*spelling, *shapes],
        [F.col("case"), *shapes[:2]],
        [*spelling, F.least(F.size("words"), F.lit(5)), column_kind],
        [window[0], left[0], right[0], column_kind],
        [window[0] == _UNKNOWN, window[-1] == _EDGE, column_kind],
        *([window[offset]] for offset in range(-2, 3)),
        *([window[0], window[offset]] for offset in (-1, 1)),
        [window[-1], window[0], window[1]],
        *(
            [window[0] == _UNKNOWN, *side[:count]]
            for side in (left, right)
            for count in (1, 2, 3)
        ),
    ]
    return [F.hash(F.lit(i), *parts) for i, parts in enumerate(templates)]


def _mask_unknown_words(known_words: list[str]) -> Column:
    """Replace `words` that are not in `known_words` with null.

    Uses a SQL expression because `isin` takes seconds to pass thousands of literals to the JVM.
    """
    sql_literals = (
        ", ".join(f"string(X'{word.encode().hex()}')" for word in known_words) or "NULL"
    )
    return F.expr(f"transform(words, own -> if(own IN ({sql_literals}), own, NULL))")


def _get_or_sentinel(array_col: str, pos: Column) -> Column:
    return F.coalesce(
        F.get(array_col, pos), F.when(pos.isNull(), _UNKNOWN).otherwise(_EDGE)
    )

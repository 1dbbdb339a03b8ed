"""Detect and redact credentials using regex patterns and a conditional random field (CRF).

The patterns match the most common formats. The CRF tags every token of every text based on its
shape, its context and the file type, and adds keys and passwords that no pattern matches.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import per_text
from lakegauge.llm.corpus import bounded_sample, materialize, text_or_empty
from lakegauge.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from lakegauge.llm.secret_examples import Example, generate_synthetic_examples
from lakegauge.llm.secret_features import TokenSpans
from lakegauge.llm.spans import redact

TAGGED_KIND = "tagged"
MIN_TAGGED_LENGTH = 6
PLACEHOLDER = "[SECRET]"
SAMPLE_SNIPPETS = 700
SYNTHETIC_EXAMPLES = 7000
# A short word seen in at least this many distinct contexts is treated as vocabulary, not a secret.
MIN_CONTEXTS = 3

# Split lines of any length into snippets, breaking at nearby whitespace where possible.
_SNIPPET_PATTERN = r"[^\n]{1,120}\S{0,200}"
_MIXED_CHARS_PATTERN = "[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]"
_SHORT_WORD = "(?<![A-Za-z0-9])([A-Za-z0-9]{4,19})(?![A-Za-z0-9])"
_CONTEXT_LETTERS = 8
_SECRET_TAIL_PATTERN = re.compile(r"(?:[+/_!#$%&*-]*+[A-Za-z0-9]++)*+(?:==?(?![\w=]))?")


class SecretPattern(NamedTuple):
    """A regex that captures a secret of at least `min_length`. `clue` is a regex prefilter."""

    expression: re.Pattern
    min_length: int
    clue: str


PATTERNS = {
    "assign": SecretPattern(
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
        "[:=]",
    ),
    "access": SecretPattern(re.compile("(AKIA[A-Z0-9]+)"), 20, "AKIA"),
    "hex": SecretPattern(re.compile("([0-9a-f]{24,})"), 24, "[0-9a-f]{24}"),
}


def find_secrets(
    docs: DataFrame, tagger: LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, each with `kind`, `start` and `end`.

    `kind` is a key of `PATTERNS`, whose matches are always reported, or `tagged` for additional
    spans from the tagger. Spans are sorted by start, then by kind in that order. Null or empty
    texts have no spans. Rows are scanned independently, regardless of their ids. Very long texts
    are not chunked and need about 40 times their size in task memory.

    An assignment's span covers its value. With `whole_matches`, it starts at the keyword instead.
    """
    return docs.select("doc_id", _secret_spans(tagger, whole_matches).alias("spans"))


def redact_secrets(
    docs: DataFrame, tagger: LinearChainCRF, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows, columns and nulls."""
    return docs.withColumn(
        "text", redact(F.col("text"), _secret_spans(tagger), placeholder)
    )


def train_tagger(
    docs: DataFrame,
    labelled_examples: Sequence[Example] = (),
    sample_size: int = SAMPLE_SNIPPETS,
) -> LinearChainCRF:
    """Train a tagger on weakly labelled corpus samples and any `labelled_examples`.

    Lines are split into snippets. Up to `sample_size` are sampled from each of three groups:
    snippets with a digit, snippets without one, and `hard_negatives`. The patterns label them.
    Synthetic secrets and non-secret values embedded in these snippets supply further training data.
    """
    snippet_array = F.regexp_extract_all(text_or_empty(), F.lit(_SNIPPET_PATTERN), 0)
    snippets = docs.select("doc_id", F.explode(snippet_array).alias("piece"))
    sampled = bounded_sample(
        snippets, sample_size, stratum=F.col("piece").rlike("[0-9]")
    )
    negatives = bounded_sample(
        materialize(hard_negatives(snippets), "hard-negatives"), sample_size
    )
    return fit_tagger(
        sorted({row.piece for row in sampled.collect() + negatives.collect()}),
        labelled_examples,
    )


def hard_negatives(snippets: DataFrame) -> DataFrame:
    """Return one `piece` per vocabulary `word` that mixes cases or digits like a password."""
    snippet, word = F.col("piece"), F.col("word")
    candidate_word = F.explode(F.regexp_extract_all(snippet, F.lit(_SHORT_WORD))).alias(
        "word"
    )
    occurrences = (
        snippets.filter(snippet.rlike(_MIXED_CHARS_PATTERN))
        .select(snippet, candidate_word)
        .filter(word.rlike(_MIXED_CHARS_PATTERN))
    )
    start = F.greatest(F.position(word, snippet) - _CONTEXT_LETTERS, F.lit(1))
    context = F.substr(snippet, start, F.length(word) + 2 * _CONTEXT_LETTERS)
    distinct_contexts = occurrences.groupBy(word, context).agg(
        F.min(snippet).alias("piece")
    )
    context_counts = distinct_contexts.groupBy(word).agg(
        F.min(snippet).alias("piece"), F.count("*").alias("count")
    )
    return context_counts.filter(F.col("count") >= MIN_CONTEXTS).drop("count")


def fit_tagger(
    snippets: Sequence[str], labelled_examples: Sequence[Example] = ()
) -> LinearChainCRF:
    """Fit a tagger on sampled corpus `snippets`, synthetic examples and `labelled_examples`."""
    weak_examples = [
        (snippet, [span[1:] for span in matches])
        for snippet, matches in zip(
            snippets, _find_pattern_spans(pa.array(snippets, pa.string())), strict=True
        )
        # A match without a digit is as likely a variable as a secret, so its label is unreliable.
        if all(re.search("[0-9]", snippet[start:end]) for _, start, end in matches)
    ]
    texts, spans = zip(
        *weak_examples,
        *generate_synthetic_examples(snippets, SYNTHETIC_EXAMPLES),
        *labelled_examples,
        strict=True
    )
    tokens = TokenSpans(pa.array(texts, pa.string()))
    rows, starts = tokens.code_points(tokens.starts)
    _, ends = tokens.code_points(tokens.ends)
    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    tags = np.full(len(rows), OUTSIDE)
    for row, secret_spans in enumerate(spans):
        row_tokens = np.arange(row_offsets[row], row_offsets[row + 1])
        for start, end in secret_spans:
            span_tokens = row_tokens[
                (starts[row_tokens] < end) & (ends[row_tokens] > start)
            ]
            tags[span_tokens], tags[span_tokens[:1]] = INSIDE, BEGIN
    return fit_crf(tokens.features(), tags, tokens.is_first)


def _secret_spans(tagger: LinearChainCRF, whole_matches: bool = False) -> Column:
    def scan_batch(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        spans_by_row = _find_pattern_spans(texts, whole_matches)
        covered = {}
        for row, start, end in _find_tagged_spans(texts, tagger):
            if row not in covered:
                covered[row] = {
                    pos
                    for _, span_start, span_end in spans_by_row[row]
                    for pos in range(span_start, span_end)
                }
            if end - start >= MIN_TAGGED_LENGTH and not covered[row].issuperset(
                range(start, end)
            ):
                spans_by_row[row].append((TAGGED_KIND, start, end))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    return per_text(scan_batch, "array<struct<kind: string, start: int, end: int>>")


def _find_pattern_spans(
    texts: pa.Array, whole: bool = False
) -> list[list[tuple[str, int, int]]]:
    """Return the spans matched by `PATTERNS` in each text, grouped by kind."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (regex, min_length, prefilter) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans_by_row[row] += [
                (kind, *match.span(0 if whole else 1))
                for match in regex.finditer(texts[row].as_py())
                if len(match[1]) >= min_length
            ]
    return spans_by_row


def _find_tagged_spans(
    texts: pa.Array, tagger: LinearChainCRF
) -> list[tuple[int, int, int]]:
    """Return the row, start and end of each span on the tagger's Viterbi path.

    Spans are extended over adjacent trailing characters so that no suffix of a secret is exposed.
    """
    tokens = TokenSpans(texts)
    if not len(tokens.starts):
        return []
    tags = tagger.viterbi(tagger.emissions(tokens.features()), tokens.is_first)
    in_span = tags != OUTSIDE
    continues_span = (tags == INSIDE) & np.roll(in_span, 1) & ~tokens.is_first
    rows, starts = tokens.code_points(tokens.starts[in_span & ~continues_span])
    _, ends = tokens.code_points(tokens.ends[in_span & ~np.roll(continues_span, -1)])
    text_by_row = {row: texts[row].as_py() for row in set(rows.tolist())}
    spans = []
    for row, start, end in zip(
        rows.tolist(), starts.tolist(), ends.tolist(), strict=True
    ):
        if spans and spans[-1][0] == row and start < spans[-1][2]:
            _, start, prev_end = spans.pop()
            end = max(end, prev_end)
        spans.append(
            (row, start, _SECRET_TAIL_PATTERN.match(text_by_row[row], end).end())
        )
    return spans

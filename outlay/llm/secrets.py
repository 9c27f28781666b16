"""Secret detection and redaction using only native Spark expressions.

Three regexes match common credential formats. Other formats are detected with two character-level
Markov models, one for random strings and one for ordinary identifiers: a token is flagged as a
secret if it is far more likely under the first model than under the second.
"""

import string
from collections import Counter
from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat_ws,
    create_map,
    elt,
    exists,
    explode,
    flatten,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from outlay.llm.expressions import (
    prevent_inlining,
    indices,
    let,
    running_sums,
    substrings,
    text_or_empty,
)
from outlay.llm.sampling import sample_documents
from outlay.plans.partitions import repartition_for_fanout

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
_TOKEN = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# State 0 represents both the start of a token and any character outside the alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-="
_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.1
_UNITS_PER_NAT = 100


def labelled_tokens(documents: DataFrame, sample_size: int = 500) -> DataFrame:
    """Generate synthetic ``(token, is_secret)`` training examples from an unlabelled corpus.

    Negative examples are words from up to ``sample_size`` documents, joined like code identifiers.
    Positive examples are digests of those words, encoded in common key formats.
    """

    def split_into_triples(words: Column) -> Column:
        return transform(indices(size(words), 3), lambda i: F.slice(words, i + 1, 3))

    words = regexp_extract_all(lower(text_or_empty()), lit("[a-z]+"), 0)
    sample = sample_documents(documents, sample_size)
    phrases = repartition_for_fanout(sample, "doc_id").select(
        explode(let(words, split_into_triples)).alias("words")
    )

    capitalized = replace(initcap(array_join("words", " ")), lit(" "))
    numeric_suffix = pmod(F.hash("words"), lit(3000)).cast("string")
    identifiers = [
        *(array_join("words", separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join("words", separator)) for separator in ("", "_")),
        capitalized,
        concat_ws("_", "words", numeric_suffix),
    ]
    digest = md5(array_join("words", " "))
    base64 = F.base64(unhex(digest))
    keys = [
        digest,
        base64,
        translate(base64, "+/=", "-_"),
        upper(base64),
        lower(base64),
    ]

    def choose_by_hash(variants: Sequence[Column]) -> Column:
        return elt(
            pmod(xxhash64("words"), lit(len(variants))).cast("int") + 1, *variants
        )

    token_by_label = create_map(
        lit(False), choose_by_hash(identifiers), lit(True), choose_by_hash(keys)
    )
    return phrases.select(explode(token_by_label).alias("is_secret", "token"))


def train_token_model(examples: DataFrame) -> list[int]:
    """Compute each character bigram's log-likelihood ratio from ``(token, is_secret)`` examples.

    Bigrams are counted in Spark; only a fixed-size table is collected to the driver. Examples
    containing nulls are ignored, and a model trained on no examples detects nothing.
    """
    counts = (
        examples.select(
            col("is_secret").cast("boolean"), explode(_transitions(col("token")))
        )
        .dropna()
        .groupBy("is_secret", "col")
        .count()
        .collect()
    )
    bigram_counts, state_counts = Counter(), Counter()
    for is_secret, bigram, count in counts:
        bigram_counts[is_secret, bigram] = count
        state_counts[is_secret, bigram // _STATES] += count

    def smoothed_probability(is_secret: bool, bigram: int) -> float:
        estimate = (bigram_counts[is_secret, bigram] + 1) / (
            state_counts[is_secret, bigram // _STATES] + _STATES
        )
        return (1 - _SMOOTHING) * estimate + _SMOOTHING / _STATES

    def score_bigram(bigram: int) -> int:
        score = round(
            _UNITS_PER_NAT
            * log(
                smoothed_probability(True, bigram) / smoothed_probability(False, bigram)
            )
        )
        # Repeated characters, as in separator lines and placeholders, never indicate randomness.
        return min(score, 0) if bigram // _STATES == bigram % _STATES else score

    return [score_bigram(bigram) for bigram in range(_STATES**2)]


def log_likelihood_ratio(token: Column, model: Sequence[int]) -> Column:
    """Return the token's log-likelihood ratio (random string vs. identifier) in nats."""
    bigram_scores = split(lit(",".join(map(str, model))), ",").cast("array<long>")
    score = aggregate(
        _transitions(token), lit(0).cast("long"), lambda acc, i: acc + bigram_scores[i]
    )
    return score / _UNITS_PER_NAT


def find_secrets(
    documents: DataFrame, model: Sequence[int], min_ratio: float = 12.0
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)``, to each document, without a shuffle.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then kind, and spans of different kinds may overlap:

    - ``assign``: 12 or more characters assigned to a name such as ``password`` or ``api_key``;
    - ``access``: an AWS access key ID; ``hex``: 16 or more lowercase hexadecimal digits;
    - ``random``: a token of 16 or more characters scoring at least ``min_ratio`` under ``model``.

    Null and empty texts have no spans. Long texts are scanned without truncation.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def find_spans(text: Column) -> Column:
        has_assignment_operator = text.contains("=") | text.contains(":")
        spans_by_kind = array(
            when(
                has_assignment_operator,
                _match_spans(0, text, _ASSIGNMENT, has_long_value),
            ),
            when(text.contains("AKIA"), _match_spans(1, text, _ACCESS_KEY)),
            _match_spans(2, text, _HEX),
            _match_spans(
                3,
                text,
                _TOKEN,
                lambda token: log_likelihood_ratio(token, model) >= min_ratio,
            ),
        )
        return sort_array(flatten(array_compact(spans_by_kind)))

    def with_kind_name(span: Column) -> Column:
        kind = lit([*PATTERN_KINDS, MODEL_KIND])[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    secrets = transform(let(text_or_empty(), find_spans), with_kind_name)
    return documents.withColumn("secrets", prevent_inlining(secrets))


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each group of overlapping or adjacent spans with one placeholder; preserve nulls."""
    gap_bounds = zip_with(
        array_prepend(sort_array(secrets["end"]), 0),
        array_append(sort_array(secrets["start"]), length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    gaps = F.filter(
        gap_bounds,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(secrets)),
    )
    redacted = array_join(substrings(text, gaps), placeholder)
    return when(size(secrets) > 0, redacted).otherwise(text)


def _transitions(token: Column) -> Column:
    """Encode each (previous, current) character pair as an index into the model."""
    states = transform(
        split(token, ""), lambda character: instr(lit(_ALPHABET), character)
    )
    return let(
        array_prepend(states, 0),
        lambda padded: transform(
            F.slice(padded, 2, size(padded)),
            lambda state, i: padded[i] * _STATES + state,
        ),
    )


def _match_spans(
    kind: int,
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return ``(start, kind, end)`` for leftmost matches passing ``predicate``, or null if none do.

    Spark's regex extraction returns no offsets, so they are cumulative match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        span = struct(start.alias("start"), lit(kind).alias("kind"), end.alias("end"))
        return when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        spans = let(
            running_sums(segment_lengths),
            lambda ends: transform(
                matches, lambda match, i: build_span(match, ends[i + 1])
            ),
        )
        return when(
            exists(matches, lambda match: predicate(match)), array_compact(spans)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)

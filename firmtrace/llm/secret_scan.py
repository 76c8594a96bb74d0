"""Secret detection and redaction.

Three fixed formats are always reported. Any other value in a credential context is reported if its estimated
guess cost is high, which distinguishes ``pwd: Tr0ub4dor&3`` from ``pwd: changeme`` and "the password is wrong".
The estimator's dictionary is built from the corpus, so it covers the corpus languages.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lower,
    split,
)

from firmtrace.llm.batches import BatchFunction, map_text_batches
from firmtrace.llm.corpus import select_id_and_text
from firmtrace.llm.guess_cost import GuessCostEstimator, total_bits
from firmtrace.llm.shuffles import stored

# Fixed formats, as kind -> (regex whose capture group is the secret, minimum secret length).
SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CREDENTIAL = "credential"

# Common passwords and words used in placeholder values.
PLACEHOLDER_WORDS = (
    "password 123456 secret admin test example changeme your here token key api none null true false "
    "redacted placeholder todo dummy sample default user root login pass welcome letmein master enter insert"
).split()

_SECRET_KEYWORDS = r"password|passwd|passphrase|passcode|passwort|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;]*[^\s"',;.)]))"""
_CONTEXT_PATTERNS = (
    rf"""(?ai)(?:{_SECRET_KEYWORDS})(?:[_-]?key)?["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{_VALUE_PATTERN}""",
    rf"(?ai)(?:password|passphrase|passcode) (?:is|was):? {_VALUE_PATTERN}",
    rf"(?ai)--(?:{_SECRET_KEYWORDS}) ++{_VALUE_PATTERN}",
    r"(?ai)authorization: *+(?:bearer|basic) ++([A-Za-z0-9+/_.=~-]+)",
    r"://[^\s/:@]*+:([^\s/@]++)@",
)
# Matches references to a credential, such as environment or template variables.
_VARIABLE_REFERENCE_PATTERN = r"\$\{[\w.]+\}|\$[A-Z_]+|\{\{.*|<[\w -]+>|%\w+%|(?:os|process|System)\.(?:env|getenv).*"
# A text that fails this prefilter cannot match any format or context pattern.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS}|authorization)|://|AKIA|[0-9a-f]{{24}}"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, "
    "guess_bits: double, segments: array<string>, match_start: long>>"
)


def find_common_words(documents: DataFrame, max_words: int = 30_000) -> list[str]:
    """Return up to ``max_words`` of the most common words of 3 to 20 letters, by descending document frequency.

    Words with the same frequency are all included or all excluded. Computing the frequency cutoff first
    avoids collecting the top words from every partition.
    """
    words = array_distinct(split(lower("text"), r"\P{L}+"))
    exploded = documents.select(explode(words).alias("word")).filter(
        length("word").between(3, 20)
    )
    counts = stored(
        exploded.groupBy("word")
        .agg(count("*").alias("documents"))
        .filter(col("documents") > 1)
    )
    bins = (
        counts.groupBy("documents").count().orderBy(desc("documents")).take(max_words)
    )
    top_bins = [
        row
        for row, total in zip(bins, accumulate(row["count"] for row in bins))
        if total <= max_words
    ]
    top_words = (
        counts.filter(col("documents") >= top_bins[-1].documents).collect()
        if top_bins
        else []
    )
    return [
        row.word
        for row in sorted(top_words, key=lambda row: (-row.documents, row.word))
    ]


def scan_secrets(
    documents: DataFrame,
    common_words: Sequence[str] = (),
    min_bits: float = 24.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` of its secrets, and its text ``redacted`` with ``mask``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, the value's ``guess_bits``,
    and the kinds of its lowest-cost ``segments``. Spans are sorted by start, then in ``SECRET_FORMATS`` order.
    Spans of different kinds may overlap. A value in a credential context has the kind ``credential`` if no fixed
    format matched it and its guess cost is at least ``min_bits`` for an attacker who knows ``common_words``.

    Only the value, from ``start`` to ``end``, is redacted. ``match_start`` is the offset of the full format
    match: the start of the key for the kind ``assign``, and ``start`` for all others.

    Each row is scanned independently and in full, so duplicate rows and null ids are preserved. Null text is
    treated as empty and has no spans. Empty input returns an empty result. Other columns are ignored,
    regardless of name.
    """
    dictionary = [*PLACEHOLDER_WORDS, *common_words]

    def make_batch_function() -> BatchFunction:
        estimator = GuessCostEstimator(dictionary)

        def scan_text(text: str) -> tuple[list[tuple], str | None]:
            spans = _find_secret_spans(text, estimator, min_bits)
            return spans, _redact(text, spans, mask) if spans else None

        def scan_batch(texts: pa.Array) -> list[tuple]:
            prefilter_hits = pc.match_substring_regex(
                texts, _PREFILTER_PATTERN
            ).to_pylist()
            return [
                scan_text(text.as_py()) if is_hit else ([], None)
                for text, is_hit in zip(texts, prefilter_hits)
            ]

        return scan_batch

    scan_result = map_text_batches(
        make_batch_function, f"struct<spans: {_SPANS_SCHEMA}, redacted: string>", "text"
    )
    scanned = select_id_and_text(documents).withColumn("found", scan_result)
    return scanned.select(
        "doc_id", "found.spans", coalesce("found.redacted", "text").alias("redacted")
    )


def _find_secret_spans(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> list[tuple]:
    hits = [
        (kind, *match.span(1), match.start())
        for kind, (pattern, min_length) in SECRET_FORMATS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    context_spans = {
        match.span(match.lastindex)
        for pattern in _CONTEXT_PATTERNS
        for match in re.finditer(pattern, text)
        if not re.fullmatch(_VARIABLE_REFERENCE_PATTERN, match[match.lastindex])
    }
    hits += [
        (CREDENTIAL, start, end, start)
        for start, end in sorted(context_spans - {hit[1:3] for hit in hits})
    ]

    spans = []
    for kind, start, end, match_start in sorted(hits, key=itemgetter(1)):
        segments = estimator.cheapest(text[start:end])
        bits = total_bits(segments)
        if kind != CREDENTIAL or bits >= min_bits:
            spans.append(
                (
                    kind,
                    start,
                    end,
                    bits,
                    [segment.kind for segment in segments],
                    match_start,
                )
            )
    return spans


def _redact(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

"""Detect credentials in documents using known patterns and randomness tests.

Three regexes produce the *base* spans. Every other long token in a common encoding is tested for
uniform randomness, which distinguishes generated keys from identifiers, paths and words. The
tests' power grows with token length, so the Benjamini-Hochberg procedure sets a separate
corpus-wide threshold for each encoding and length bucket. Tokens for which randomness is not
rejected become spans of kind ``random``. A run of symbols that fits no single encoding, such as a
path with a hyphen, is split on its separators, and each long subtoken is treated as a token.

Texts are read in one pass that outputs only spans and a bounded p-value histogram, never a secret.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lessontrail.llm.corpus import doc_id, text_or_empty
from lessontrail.llm.randomness import infer_encoding, randomness_p_value
from lessontrail.llm.tasks import map_rows
from lessontrail.sources.scratch import materialize

KINDS = ("assign", "access", "hex", "random")

_KEY_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGNMENT = re.compile(
    rf"""(?:{"|".join(_KEY_WORDS)})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_VALUE_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

_MIN_TOKEN_LENGTH = 20
_TOKEN_SYMBOL = "[A-Za-z0-9+/_-]"
_TOKEN = re.compile(f"{_TOKEN_SYMBOL}{{{_MIN_TOKEN_LENGTH},}}")
_IS_TOKEN_BYTE = bytes(bool(re.match(_TOKEN_SYMBOL, chr(byte))) for byte in range(256))
# Either pair of separators may be part of a key, so split a run on each pair and on both.
_SUBTOKEN_PATTERNS = [
    re.compile(f"[A-Za-z0-9{extra_chars}]{{{_MIN_TOKEN_LENGTH},}}")
    for extra_chars in ("_-", "+/", "")
]
# Vendors add a prefix such as "sk_live_" before the random part of a key.
_TOKEN_PREFIX = re.compile(
    f"(?:[A-Za-z]{{1,10}}[_-]){{1,3}}(?=[A-Za-z0-9]{{{_MIN_TOKEN_LENGTH},}}$)"
)

_LEVELS_PER_DECADE, _DECADES = 20, 15
_FINDINGS_SCHEMA = (
    "doc_id long, base array<struct<start: long, kind: int, end: long>>, "
    "tokens array<struct<start: long, end: long, stratum: string, p_value: double, hash: long>>"
)


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each row of ``doc_id`` and ``text``.

    A span has a ``kind`` from ``KINDS``, and ``start`` and exclusive ``end`` in code points;
    spans are sorted by start, then kind. Spans of different kinds may overlap, but a ``random``
    span is never contained in a base span. Two ``random`` spans overlap only when they come from
    different splits of the same run. Among the tokens rejected as non-random, the expected
    fraction of real keys is at most ``false_discovery_rate``.

    A null text is treated as empty and has no spans. Duplicate rows and null ids are preserved,
    and other columns are ignored. Tokens are deduplicated when computing the thresholds.
    """
    findings_df = materialize(
        map_rows(documents.select(doc_id(), text_or_empty()), _scan, _FINDINGS_SCHEMA)
    )
    thresholds = compute_rejection_thresholds(
        findings_df.select(F.inline("tokens")), false_discovery_rate
    )
    threshold_map = F.map_from_arrays(
        F.lit(["", *thresholds]), F.lit([0, *thresholds.values()])
    )

    def is_random(token: Column) -> Column:
        return F.coalesce(
            _evidence_level(token.p_value) < threshold_map[token.stratum], F.lit(True)
        )

    def to_span(token: Column) -> Column:
        kind = F.lit(KINDS.index("random"))
        return F.struct(
            token.start.alias("start"), kind.alias("kind"), token.end.alias("end")
        )

    def decode_kind(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span.kind]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = F.sort_array(
        F.concat("base", F.transform(F.filter("tokens", is_random), to_span))
    )
    return findings_df.select("doc_id", F.transform(spans, decode_kind).alias("spans"))


def compute_rejection_thresholds(
    tokens_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest evidence level at which Benjamini-Hochberg rejects, per ``stratum``.

    Levels bucket ``p_value`` on a log scale, 20 per decade. Rounding each p-value up to its level
    keeps the procedure valid and reduces its input to a few hundred histogram rows per stratum.
    """
    histogram_df = (
        tokens_df.select(
            "stratum", _evidence_level(F.col("p_value")).alias("level"), "hash"
        )
        .distinct()
        .groupBy("stratum", "level")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("level")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    rejected_df = histogram_df.withColumn("allowed", critical_value).filter(
        F.pow(10.0, -F.col("level") / _LEVELS_PER_DECADE) <= F.col("allowed")
    )
    return dict(rejected_df.groupBy("stratum").agg(F.min("level")).collect())


def _evidence_level(p_value: Column) -> Column:
    return F.floor(
        -_LEVELS_PER_DECADE * F.log10(F.greatest(p_value, F.lit(10.0**-_DECADES)))
    )


def _scan(rows: Iterator[tuple]) -> Iterator[tuple]:
    min_token_mask = b"\1" * _MIN_TOKEN_LENGTH
    keywords = [word.encode() for word in _KEY_WORDS]
    for document_id, text in rows:
        # Prefilter with substring searches so most texts skip the regexes.
        lowercase_bytes, base_spans, tokens = text.encode().lower(), [], []
        if any(word in lowercase_bytes for word in keywords):
            matches = (
                m for m in _ASSIGNMENT.finditer(text) if len(m[1]) >= _MIN_VALUE_LENGTH
            )
            base_spans += [(m.start(), KINDS.index("assign"), m.end()) for m in matches]
        if min_token_mask in lowercase_bytes.translate(_IS_TOKEN_BYTE):
            for kind, pattern in _SECRET_PATTERNS.items():
                base_spans += [
                    (m.start(), KINDS.index(kind), m.end())
                    for m in pattern.finditer(text)
                ]
            tokens = list(_score_tokens(text, sorted(base_spans)))
        yield document_id, base_spans, tokens


def _find_candidate_tokens(text: str) -> Iterator[re.Match]:
    for match in _TOKEN.finditer(text):
        if infer_encoding(match[0]):
            yield match
        else:
            subtokens = (
                m
                for pattern in _SUBTOKEN_PATTERNS
                for m in pattern.finditer(text, *match.span())
            )
            yield from {subtoken.span(): subtoken for subtoken in subtokens}.values()


def _score_tokens(text: str, base_spans: list[tuple]) -> Iterator[tuple]:
    starts = [start for start, _, _ in base_spans]
    running_max_end = list(
        accumulate((end for _, _, end in base_spans), max, initial=0)
    )
    for match in _find_candidate_tokens(text):
        if running_max_end[bisect_right(starts, match.start())] >= match.end():
            continue
        prefix = _TOKEN_PREFIX.match(match[0])
        token = match[0][prefix.end() if prefix else 0 :]
        if encoding := infer_encoding(token):
            stratum = f"{encoding.name}/{len(token).bit_length()}"
            p_value = randomness_p_value(token, encoding)
            yield *match.span(), stratum, p_value, xxh64_intdigest(token) >> 1

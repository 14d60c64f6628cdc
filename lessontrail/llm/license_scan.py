"""Finding license statements by ordered signature rules, in built-in expressions and one scan.

A text is reduced to lower-case words. Each rule has a keyword, and its pattern runs only on texts
that hold that word, so most texts meet no pattern at all. Where detections overlap, one that lies
inside a longer one is suppressed, and of the rest the earlier rule wins.
"""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.llm.corpus import doc_id, text_or_empty
from lessontrail.llm.expressions import let
from lessontrail.llm.license_rules import RULES, Rule
from lessontrail.operators.columns import with_pushdown_barrier

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_DETAILS = ("priority", "label", "confidence", "is_base")
_RULE_TYPE = (
    "array<struct<priority: int, label: string, confidence: double, is_base: boolean, "
    "keyword: string, pattern: string>>"
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The license statements in each row of ``doc_id`` and ``text``; other columns are ignored.

    The result has ``n_words``, the surviving ``detections``, and ``base``: every match of a base
    rule, suppressed or not. Each has a ``label``, a ``confidence``, and ``start`` and exclusive
    ``end`` in words from 0. ``score`` is the highest confidence among the detections, or 0.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null
    text is empty. Repeated rows and null ids are passed on.
    """

    def scan(words: Column) -> Column:
        def outcome(matches: Column) -> Column:
            uncontained = _suppress_overlaps(matches, _contains)
            detections = let(
                uncontained, lambda left: _suppress_overlaps(left, _outranks)
            )
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.filter(matches, lambda match: match.is_base).alias("base"),
                detections.alias("detections"),
            )

        return let(_find_matches(words, rules), outcome)

    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    scanned = let(F.regexp_extract_all(lowered, F.lit(_WORD), 0), scan).alias("scanned")
    score = F.coalesce(F.array_max("scanned.detections.confidence"), F.lit(0.0))
    rows = with_pushdown_barrier(documents.select(doc_id(), text_or_empty()), scanned)
    return rows.select("doc_id", "scanned.*", score.alias("score"))


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """All matches of the rules whose keyword is among the words, ordered by their start.

    The patterns run on the words with their numbers, as in " 7:mit 8:license", so that a match
    tells its own place.
    """
    table = [
        rule._asdict()
        | {
            "priority": priority,
            "pattern": f" (?:{rule.pattern})".replace(" ", r"(?:\x20\d+:)"),
        }
        for priority, rule in enumerate(rules)
    ]
    all_rules = F.from_json(F.lit(json.dumps(table)), _RULE_TYPE)
    all_keywords = sorted({rule.keyword for rule in rules})

    def run(rule: Column, numbered: Column) -> Column:
        def detection(found: Column) -> Column:
            start = F.substring_index(found, ":", 1).cast("long")
            end = start + F.regexp_count(found, F.lit(":"))
            details = (rule[name].alias(name) for name in _RULE_DETAILS)
            return F.struct(start.alias("start"), end.alias("end"), *details)

        whole_words = F.concat(rule.pattern, F.lit(r"(?![^\x20])"))
        return F.transform(F.regexp_extract_all(numbered, whole_words, 0), detection)

    def run_gated(keywords: Column) -> Column:
        gated = F.filter(
            all_rules, lambda rule: F.array_contains(keywords, rule.keyword)
        )
        labelled = F.transform(
            words, lambda word, at: F.concat(F.lit(" "), at, F.lit(":"), word)
        )
        found = let(
            F.concat_ws("", labelled),
            lambda text: F.transform(gated, lambda rule: run(rule, text)),
        )
        return F.when(F.size(keywords) > 0, F.sort_array(F.flatten(found))).otherwise(
            F.array()
        )

    return let(
        F.array_distinct(F.filter(words, lambda word: word.isin(all_keywords))),
        run_gated,
    )


def _contains(other: Column, match: Column) -> Column:
    is_longer = other.end - other.start > match.end - match.start
    return (other.start <= match.start) & (other.end >= match.end) & is_longer


def _outranks(other: Column, match: Column) -> Column:
    return (
        (other.start < match.end)
        & (other.end > match.start)
        & (other.priority < match.priority)
    )


def _suppress_overlaps(
    matches: Column, beats: Callable[[Column, Column], Column]
) -> Column:
    """The matches, ordered by start, that no overlapping one beats.

    A rule's matches start at different words, which bounds how far apart in the order two that
    overlap can be. Only that neighbourhood is searched, so the work is linear in the matches.
    """
    longest = F.array_max(F.transform(matches, lambda match: match.end - match.start))
    rules_met = F.size(F.array_distinct(matches.priority))

    def stands(match: Column, at: Column, reach: Column) -> Column:
        near = F.slice(matches, F.greatest(at - reach, F.lit(0)) + 1, 2 * reach + 1)
        return ~F.exists(near, lambda other: beats(other, match))

    bound = (longest * rules_met).cast("int")
    return let(
        bound,
        lambda reach: F.filter(matches, lambda match, at: stands(match, at, reach)),
    )

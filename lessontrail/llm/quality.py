"""Rule-based quality filtering for documents and their source hosts.

A document is rejected if it fails a rule, or if most documents from its host do. A host's failure
rate is shrunk towards the corpus rate with a beta prior fitted to all hosts, so three bad pages
do not block a small site while three thousand do block a content farm.

Only built-in Spark expressions are used. Texts are read once and never shuffled for counting;
host counts use partial aggregation and are joined back with a salted join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.llm.corpus import doc_id, document_key, text_or_empty, row_struct
from lessontrail.llm.expressions import let
from lessontrail.llm.joins import salted_join
from lessontrail.operators.columns import with_pushdown_barrier
from lessontrail.sources.scratch import materialize

_WINDOW_WORDS = 8
# In Java regexes, \s matches only space and the five control characters from tab to CR.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 10.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. The first two are the base rules."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_word: float = 0.2
    max_capital_share: float = 0.5
    max_duplicate_line_share: float = 0.5
    max_stutter_share: float = 0.3
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with its strength as a pseudo-count of documents."""

    mean: float
    strength: float


def assess_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality of each row of ``doc_id``, ``text`` and ``source``.

    Other columns are ignored. Returns one row per input row, including duplicates, with:

    - ``n_words``, and ``word_chars``, their total length in code points;
    - ``n_symbols``, ``n_capitals``, and ``n_stutters``, the words equal to the previous word;
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier one;
    - ``n_repeat_words``, the words covered by an 8-gram that occurs more than once;
    - ``failed_rules``, the rule names, and ``base_failed``, true if too short or too repetitive;
    - ``host``, its smoothed ``host_failure_rate``, ``host_blocked``, and the final ``kept`` flag.

    A null text has no words and fails. ``source`` is a host name or a URL. If it is null or
    empty, only the document-level rules apply. A null ``doc_id`` is preserved.
    """
    signals_df = materialize(_with_quality_signals(documents, rules, doc_id()))
    joined_df = salted_join(
        signals_df, assess_hosts(signals_df, rules), "host", "document", "left"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return joined_df.select(
        "doc_id",
        "signals.*",
        "failed_rules",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~F.col("failed") & ~is_blocked).alias("kept"),
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_documents`` marks as kept, with all their columns."""
    passing_row = F.when(~F.col("failed"), F.col("row")).alias("row")
    outcomes_df = materialize(
        _with_quality_signals(documents, rules, row_struct()).select(
            "document", "host", "failed", passing_row
        )
    )
    blocked_df = assess_hosts(outcomes_df, rules).filter("host_blocked").select("host")
    passing_df = outcomes_df.filter("NOT failed")
    return salted_join(passing_df, blocked_df, "host", "document", "left_anti").select(
        "row.*"
    )


def assess_hosts(
    outcomes_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``host_failure_rate`` and ``host_blocked`` per ``host`` from ``failed`` flags.

    The rate is the posterior mean. A host is blocked if its rate exceeds the threshold and is also
    more than two posterior standard deviations above the corpus rate: if all hosts are equally
    bad, the host carries no information about a document's quality.
    """
    hosts_df = materialize(
        outcomes_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior = fit_beta_prior(hosts_df)
    posterior_strength = F.col("documents") + prior.strength
    rate = (F.col("failures") + prior.mean * prior.strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = (rate > rules.max_host_failure_rate) & (rate - 2 * stddev > prior.mean)
    return hosts_df.select(
        "host", rate.alias("host_failure_rate"), is_blocked.alias("host_blocked")
    )


def fit_beta_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``documents`` and ``failures`` by the method of moments.

    Uses Kleinman's estimator (1973): the variance of host rates in excess of sampling variance
    gives the correlation between two documents from the same host.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_documents, n_failures, size_sum_sq, weighted_rate_sum_sq = (
        hosts_df.select(
            F.count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size**2),
            F.sum(failures**2 / size),
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, _STRONGEST_PRIOR)
    mean = n_failures / n_documents
    variance = mean * (1 - mean)
    excess = weighted_rate_sum_sq - n_documents * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_documents - size_sum_sq / n_documents - (n_hosts - 1))
    if excess <= 0 or max_excess <= 0:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    strength = round(max_excess / excess - 1, 3)
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _with_quality_signals(
    documents: DataFrame, rules: QualityRules, passthrough: Column
) -> DataFrame:
    host = F.regexp_extract(F.lower(F.trim(F.col("source").cast("string"))), _HOST, 1)
    projected_df = documents.select(
        passthrough,
        document_key(),
        F.nullif(host, F.lit("")).alias("host"),
        text_or_empty(),
    )
    return (
        with_pushdown_barrier(
            projected_df, _compute_signals(F.col("text")).alias("signals")
        )
        .drop("text")
        .withColumn("failed_rules", _failed_rules(F.col("signals"), rules))
        .withColumn("failed", F.size("failed_rules") > 0)
    )


def _failed_rules(signals: Column, rules: QualityRules) -> Column:
    n_words = signals.n_words
    failures = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * signals.n_repeat_words
        > rules.max_repeated_percent * n_words,
        "symbols": signals.n_symbols > rules.max_symbols_per_word * n_words,
        "shouting": signals.n_capitals > rules.max_capital_share * signals.word_chars,
        "duplicate_lines": signals.n_dup_lines
        > rules.max_duplicate_line_share * signals.n_lines,
        "stutter": signals.n_stutters > rules.max_stutter_share * n_words,
    }
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )


def _compute_signals(text: Column) -> Column:
    def build_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(_CAPITAL)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_struct(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, i - 1)
            next_entry = F.get(sorted_ngrams, i + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
        # Skip the sort in the common case where no n-gram repeats.
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    positions = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    ngrams = F.transform(
        positions, lambda pos: F.concat_ws(" ", F.slice(words, pos, _WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(ngrams, count_from_ngrams)
    ).otherwise(0)

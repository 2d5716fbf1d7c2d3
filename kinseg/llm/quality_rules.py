"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn-then-Test (Angelopoulos et al., 2021). The candidates are a fixed grid of levels, each of which
sets a cutoff for every rule. In each stratum, a level is *certified* if an exact binomial test on the labelled
holdout rejects the hypothesis that its false rejection rate exceeds ``max_false_rejection``. A stricter level rejects
every document that a looser one does, so fixed-sequence testing needs no correction across levels; a Bonferroni
correction splits the error probability across strata. The guarantee then holds for any choice of certified level.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kinseg.llm.frames import WORD_PATTERN, let, save_step, text_or_empty, words
from kinseg.operators.relational import skew_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Each rule caps a ratio of two counts: (numerator, denominator, cutoff at level 1).
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.04),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.4),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "digits": ("n_digits", "word_chars", 0.3),
    "long_words": ("word_chars", "n_words", 12.0),
    "short_words": ("n_words", "word_chars", 0.4),
}
LEVELS = tuple(2 ** (step / 4) for step in range(8, -9, -1))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            return (window.hash == get(sorted_windows, i - 1).hash) | (
                window.hash == get(sorted_windows, i + 1).hash
            )

        return sort_array(F.filter(sorted_windows, is_repeated).start)

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, let(let(sort_array(indexed), find_repeat_starts), count_covered)
    ).otherwise(0)


def _word_counts(found: Column) -> Column:
    starts = sequence(lit(1), size(found) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(found, start, REPEAT_WINDOW))
    )
    return struct(
        size(found).alias("n_words"),
        length(array_join(found, "")).alias("word_chars"),
        when(size(found) > REPEAT_WINDOW, let(windows, _count_words_in_repeats))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``stratum``, counts and ``base_failed``, without text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words in
    8-word windows that occur more than once. A document fails the base rules if it has fewer than 20 words (including
    null or empty text) or over 30% repeated words. Long texts are not truncated. Rows with a null ``stratum`` form
    their own stratum. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    parsed = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64(text).alias("text_hash"),
        let(words(text), _word_counts).alias("by_word"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        regexp_count(text, lit("[0-9]")).alias("n_digits"),
    )
    counts = {
        **{
            name: col("by_word")[name]
            for name in ("n_words", "word_chars", "n_repeat_words")
        },
        **{name: col(name) for name in ("n_symbols", "n_capitals", "n_digits")},
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return save_step(
        parsed.select("doc_id", "stratum", "text_hash", *count_cols).withColumn(
            "base_failed", failed
        )
    )


def _severities() -> dict[str, Column]:
    """Return each rule's severity: the level below which it rejects the document."""
    return {
        name: try_divide(numer, denom) / cutoff
        for name, (numer, denom, cutoff) in RULES.items()
    }


def allowed_errors(n_trials: Column, rate: float, error_probability: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(n_trials, rate) <= k) <= error_probability``, or -1 if none exists.

    The exact binomial CDF is accumulated in log space to avoid underflow.
    """

    def add_term(acc: Column, k: Column) -> Column:
        high = greatest(acc.total, acc.term)
        low = least(acc.total, acc.term)
        log_cdf = high + log1p(exp(low - high))
        return struct(
            (acc.term + log((n_trials - k) / (k + 1) * (rate / (1 - rate)))).alias(
                "term"
            ),
            log_cdf.alias("total"),
            when(log_cdf <= math.log(error_probability), k)
            .otherwise(acc.allowed)
            .alias("allowed"),
        )

    initial = struct(n_trials * math.log1p(-rate), lit(-math.inf), lit(-1))
    k_values = sequence(lit(0).cast("long"), floor(n_trials * rate))
    return aggregate(
        k_values,
        initial.cast("struct<term: double, total: double, allowed: long>"),
        add_term,
    ).allowed


def _build_holdout(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts that pass the base rules, deduplicated because duplicates are not independent trials."""
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    return (
        skew_join(metrics.filter("NOT base_failed"), doc_labels, ["doc_id"])
        .groupBy("stratum", "text_hash")
        .agg(
            bool_or("good").alias("good"),
            F.max(greatest(*_severities().values())).alias("severity"),
        )
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.03,
    error_probability: float = 0.05,
) -> DataFrame:
    """Select each stratum's ``level`` and ``cutoffs``, and return them with the supporting holdout counts.

    With probability ``1 - error_probability``, no stratum's cutoffs reject more than ``max_false_rejection`` of its
    good documents that pass the base rules. The certified level with the highest holdout accuracy is selected, with
    ties going to the least strict. Strata with too few labels to certify any level are omitted.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and unknown IDs are ignored,
    and a text counts as good if any of its labels is 1.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and error_probability between 0 and 0.5"
        )
    is_good = col("good")
    is_rejected = col("severity") > col("level")
    level_stats = save_step(
        _build_holdout(metrics, labels)
        .withColumn("level", explode(lit(list(LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("n_good_rejected"),
            count_if(~is_good & ~is_rejected).alias("n_bad_kept"),
        )
    )
    n_strata = max(1, level_stats.count() // len(LEVELS))
    n_allowed = allowed_errors(
        col("n_good"), max_false_rejection, error_probability / n_strata
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        col("n_good_rejected") + col("n_bad_kept"), desc("level")
    )
    cutoffs = struct(
        *[(col("level") * cutoff).alias(name) for name, (*_, cutoff) in RULES.items()]
    )
    return save_step(
        level_stats.withColumn("n_allowed", n_allowed)
        .filter(col("n_good_rejected") <= col("n_allowed"))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(
            "stratum",
            "level",
            cutoffs.alias("cutoffs"),
            "n_good",
            "n_good_rejected",
            "n_allowed",
            "n_bad_kept",
        )
    )


def apply_cutoffs(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the ``level``, ``failed_rules`` and ``kept`` columns. Uncalibrated strata use only the base rules."""
    join_key = struct("stratum").alias("key")
    joined = skew_join(
        metrics.select("*", join_key),
        calibration.select(join_key, "level"),
        ["key"],
        "left",
    ).drop("key")
    failures = [
        when(severity > col("level"), name) for name, severity in _severities().items()
    ]
    evaluated = joined.withColumn("failed_rules", array_compact(array(*failures)))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )

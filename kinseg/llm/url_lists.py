"""Filter web captures against the URL blocklists and allowlists in effect at fetch time.

Each list is a change log of timestamped entries. An entry is valid until the next one for the same list and
pattern, so blocking a site for a year only affects the captures fetched during that year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    hour,
    lit,
    lower,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    transform,
)

from kinseg.llm.frames import let, save_step, unpack_row, pack_row
from kinseg.operators.relational import skew_join
from kinseg.operators.timelines import build_validity_periods

# In ascending order of precedence, to break ties between entries with the same pattern, list and timestamp.
ACTIONS = ("remove", "allow", "block")
# Matches an optional scheme and userinfo, the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"


def _parse_url(url_col: str) -> Column:
    """Parse a URL into a struct of lowercase host ``labels`` and path ``segments``."""
    url = coalesce(col(url_col).cast("string"), lit(""))
    return struct(
        array_remove(
            split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
        ).alias("labels"),
        array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "").alias(
            "segments"
        ),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into validity intervals.

    Returns ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null if still active).

    ``entries`` has ``list_name``, ``pattern`` (a host with an optional path), ``action`` (``block``, ``allow`` or
    ``remove``) and ``effective_at``. Entries without a host, a known action or a timestamp are ignored. For equal
    timestamps, precedence is block, then allow, then remove. Repeating the current action is a no-op.
    """
    precedence = array_position(lit(list(ACTIONS)), col("action").cast("string"))
    rule_key = struct(
        "list_name",
        _build_pattern(col("address.labels"), col("address.segments")).alias("pattern"),
    )
    states = (
        entries.select(
            "list_name",
            _parse_url("pattern").alias("address"),
            col("effective_at").try_cast("timestamp_ntz").alias("at"),
            precedence.cast("int").alias("precedence"),
        )
        .filter(
            (size("address.labels") > 0)
            & col("at").isNotNull()
            & (col("precedence") > 0)
        )
        .groupBy(rule_key.alias("listing"), "at")
        .agg(element_at(lit(list(ACTIONS)), F.max("precedence")).alias("action"))
    )
    periods = build_validity_periods(states, "listing", "at", "action")
    return periods.filter(col("action") != "remove").select(
        "listing.*", "action", "valid_from", "valid_to"
    )


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments in a pattern."""
    return (
        size(split(substring_index(pattern, "/", 1), r"\.")),
        size(split(pattern, "/")) - 1,
    )


def _covering_patterns(parsed_url: Column) -> Column:
    """Return all patterns that match a URL: every host suffix combined with every path prefix."""
    n_labels = size(parsed_url.labels)
    hosts = transform(
        sequence(lit(1), n_labels),
        lambda start: F.slice(parsed_url.labels, start, n_labels),
    )
    prefix_lengths = sequence(lit(0), size(parsed_url.segments))
    return flatten(
        transform(
            hosts,
            lambda host: transform(
                prefix_lengths,
                lambda n: _build_pattern(host, F.slice(parsed_url.segments, 1, n)),
            ),
        )
    )


def _asof_join_intervals(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``listing`` and timestamp ``at`` to the most recently started ``interval``, unless expired.

    Each listing's history is bucketed and sorted by hour. The latest interval is forward-filled across buckets
    using only one row per hour.
    """
    starts = intervals.select(
        "listing", col("interval.valid_from").alias("at"), "interval"
    )
    events = starts.unionByName(lookups, allowMissingColumns=True).withColumn(
        "hour", struct(to_date("at").alias("day"), hour("at").alias("hour"))
    )
    preceding_hours = (
        Window.partitionBy("listing")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_intervals = events.groupBy("listing", "hour").agg(
        F.max(F.max("interval")).over(preceding_hours).alias("carried")
    )
    return (
        events.withColumn(
            "begun",
            F.max("interval").over(Window.partitionBy("listing", "hour").orderBy("at")),
        )
        .filter(col("interval").isNull())
        .join(prior_intervals, ["listing", "hour"])
        .select("listing", "at", coalesce("begun", "carried").alias("interval"))
        .filter(
            col("interval").isNotNull()
            & coalesce(col("at") < col("interval.valid_to"), lit(True))
        )
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matched rule's ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    ``captures`` has ``url`` and ``fetched_at``; see ``build_validity_intervals`` for the ``entries`` schema.
    Timestamps are compared without a time zone. A pattern also matches its subdomains and subpaths, on label and
    segment boundaries. Scheme, userinfo, port, query, fragment and host case are ignored. Active rules are
    prioritised by longest host, then longest path, then block over allow, then list name descending.

    A capture with no host, no timestamp or no matching rule is not blocked and has nulls in the rule columns.
    URL length is unlimited and duplicate captures are preserved. Empty ``captures`` returns no rows; empty
    ``entries`` blocks nothing.
    """
    rules = save_step(build_validity_intervals(entries))
    max_labels, max_segments = rules.agg(
        *[F.max(depth) for depth in _pattern_depths(col("pattern"))]
    ).first()
    intervals = rules.select(
        struct("list_name", "pattern").alias("listing"),
        struct("valid_from", "valid_to", "action").alias("interval"),
    )

    def truncate_url(parsed_url: Column) -> Column:
        """Truncate the host labels and path segments to the maximum depth of any rule."""
        labels = reverse(F.slice(reverse(parsed_url.labels), 1, max_labels or 0))
        return struct(
            labels.alias("labels"),
            F.slice(parsed_url.segments, 1, max_segments or 0).alias("segments"),
        )

    fetch_key = struct(
        let(_parse_url("url"), truncate_url).alias("address"),
        col("fetched_at").try_cast("timestamp_ntz").alias("at"),
    )
    keyed_captures = captures.select(pack_row(), fetch_key.alias("fetch"))
    candidates = (
        keyed_captures.select("fetch")
        .distinct()
        .filter((size("fetch.address.labels") > 0) & col("fetch.at").isNotNull())
        .select(
            "fetch",
            "fetch.at",
            explode(_covering_patterns(col("fetch.address"))).alias("pattern"),
        )
    )
    matches = save_step(
        skew_join(
            candidates,
            intervals.select("listing.pattern", "listing").distinct(),
            ["pattern"],
        )
    )
    precedence = struct(
        *_pattern_depths(col("pattern")), "interval.action", "listing", "interval"
    )
    best_matches = (
        skew_join(
            matches,
            _asof_join_intervals(matches.select("listing", "at").distinct(), intervals),
            ["listing", "at"],
        )
        .groupBy("fetch")
        .agg(F.max(precedence).alias("entry"))
        .select("fetch", "entry.listing.*", "entry.interval.*")
    )
    rule_columns = {
        name: col(name)
        for name in ("list_name", "pattern", "action", "valid_from", "valid_to")
    }
    joined = skew_join(keyed_captures, best_matches, ["fetch"], "left")
    return unpack_row(
        joined, {"blocked": col("action").eqNullSafe("block"), **rule_columns}
    )

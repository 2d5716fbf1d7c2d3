"""Detect credentials and classify them as live or examples based on their ownership across the corpus.

A tutorial key appears in the repositories of many owners, whereas a leaked key appears under only one or two.
Each candidate is therefore hashed, and the distinct repositories and owners per hash are counted across all
documents. The scan emits only hashes and offsets; plaintext secrets are never shuffled or written.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kinseg.llm.frames import save_step, text_or_empty
from kinseg.operators.relational import skew_join


class SecretRule(NamedTuple):
    """A detection rule that extracts ``group`` from each leftmost, non-overlapping match if it satisfies ``valid``.

    The capture group must end where the match ends. ``certain`` candidates are always reported, others only if live.
    With ``whole_match``, the reported span includes the matched text before the group, such as the variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    valid: str = ""
    certain: bool = True
    whole_match: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        valid=".{6}",
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule(
        "opaque",
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        valid=r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        certain=False,
    ),
    SecretRule(
        "login", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, valid=".{6}", certain=False
    ),
)
# Keywords that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx"
)


def _looks_generated(value: Column) -> Column:
    """Check that a value has diverse characters, much shorter tokens than an identifier, and no placeholder keyword."""
    length = F.length(value)
    has_diverse_chars = size(array_distinct(split(value, ""))) >= least(
        length / 2, lit(8)
    )
    has_short_tokens = (
        4 * regexp_count(value, lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")) > length
    )
    return has_diverse_chars & has_short_tokens & ~value.rlike(_PLACEHOLDER_PATTERN)


def _extract_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's matches in order. ``advance`` is a match's end offset relative to the previous match's end."""
    segments = arrays_zip(
        split(text, rule.pattern).alias("before"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all(text, lit(rule.pattern), rule.group).alias("value"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()),
        lambda segment: struct(
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            lit(rule.certain).alias("certain"),
            (F.length(segment.before) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole if rule.whole_match else segment.value).alias(
                "length"
            ),
            F.length(segment.value).alias("value_length"),
            segment.value.rlike(rule.valid).alias("valid"),
            _looks_generated(segment.value).alias("generated"),
            sha2(segment.value, 256).alias("fingerprint"),
        ),
    )
    return when(text.rlike(rule.pattern), matches).otherwise(array())


def _find_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match with its offsets, excluding uncertain matches contained in a ``certain`` one."""
    rule_window = Window.partitionBy("number", "rank").orderBy("pos")
    doc_window = Window.partitionBy("number").orderBy("start")
    return (
        scanned.select("number", "repository", "owner", posexplode("matches"))
        .select("*", "col.*")
        .drop("col")
        .repartition("number")
        .withColumn("end", F.sum("advance").over(rule_window))
        .filter("valid")
        .withColumn("start", col("end") - col("length"))
        .withColumn("value_start", col("end") - col("value_length"))
        .withColumn(
            "covered_to",
            F.max(when(col("certain"), col("end")).otherwise(0)).over(doc_window),
        )
        .filter(col("certain") | (col("end") > col("covered_to")))
    )


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    rules: Sequence[SecretRule] = RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets``, ordered by start offset and then by rule.

    A secret has ``kind``, ``start`` and ``end`` (code points, end exclusive), the SHA-256 ``fingerprint`` of its
    value, the value's ``n_repositories`` and ``n_owners`` across the table, and a ``verdict``: ``example`` if
    both counts reach their thresholds, else ``live`` if the value looks generated, else ``weak``. The span of an
    assignment starts at the variable name; the value itself runs from ``value_start`` to ``end``.

    ``repository`` and ``owner`` are column names; repositories are scoped by owner, and null counts as one value.
    Null or empty texts have no secrets, and long texts are not truncated. Duplicate rows are preserved but do not
    affect the counts. Other columns are ignored. Empty input returns no rows.
    """
    matches = concat(
        *[
            _extract_matches(text_or_empty(), rule, rank)
            for rank, rule in enumerate(rules)
        ]
    )
    scanned = save_step(
        docs.select(
            monotonically_increasing_id().alias("number"),
            "doc_id",
            struct(col(repository).alias("name")).alias("repository"),
            struct(col(owner).alias("name")).alias("owner"),
            matches.alias("matches"),
        )
    )
    candidates = save_step(_find_candidates(scanned))
    ownership_counts = (
        candidates.groupBy("fingerprint", "owner")
        .agg(count_distinct("repository").alias("n_repositories"))
        .groupBy("fingerprint")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            count("*").alias("n_owners"),
        )
    )
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("generated"), "live").otherwise("weak")
    )
    secret = struct(
        "kind",
        "start",
        "end",
        "fingerprint",
        "n_repositories",
        "n_owners",
        "verdict",
        "value_start",
    )
    secrets_by_doc = (
        skew_join(candidates, ownership_counts, ["fingerprint"])
        .withColumn("verdict", verdict)
        .filter(col("certain") | (col("verdict") == "live"))
        .groupBy("number")
        .agg(
            sort_array(
                collect_list(struct("start", "rank", secret.alias("secret")))
            ).alias("ordered")
        )
    )
    joined = scanned.select("number", "doc_id").join(secrets_by_doc, "number", "left")
    return joined.select(
        "doc_id", coalesce(col("ordered.secret"), array()).alias("secrets")
    )

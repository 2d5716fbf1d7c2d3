"""An exact Jaccard self-join on word shingles by grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

1. Documents with the same shingle set are deduplicated into one *member*.
2. Shingles are sorted by ascending frequency. Two sets can be similar only if their *prefixes* overlap. Unique
   shingles sort first and cannot match, so they are only counted. Most documents are pruned at this stage.
3. Members with the same size and prefix form a *group*.
4. Each group is assigned to the *family* of its most frequent prefix shingle. Families are joined on their prefixes
   and split into *blocks* of bounded weight, so thousands of near-duplicates produce a few join rows, not all pairs.
5. A *tile* holds a block and some of its candidate blocks. It filters the group pairs, expands the remaining ones
   and verifies their members. A tile returns link counts and a spanning forest instead of the matching pairs.

Shingles are compared by 64-bit hashes. Candidates are never capped or sampled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kinseg.llm.frames import (
    limit_arrow_batch_size,
    save_step,
    text_or_empty,
    unpack_row,
    pack_row,
)
from kinseg.llm.jaccard_tiles import LINKS_SCHEMA, verify_tile
from kinseg.llm.packed import ShardingConfig
from kinseg.llm.shingles import shingle_set_fingerprint, find_shared_shingles
from kinseg.operators.components import find_component_roots
from kinseg.operators.relational import cogroup_in_arrow, skew_join

# Added to a member's shared shingle count to get its weight, so the number of members per block is also bounded.
_MEMBER_WEIGHT = 256


@dataclass(frozen=True)
class JoinSettings:
    """Shingle ``width`` in words and similarity threshold in ``percent``. The other fields only affect task size."""

    width: int = 5
    percent: int = 80
    block_weight: int = 200_000
    sharding: ShardingConfig = ShardingConfig()

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` to each ``row``: its id or, if that is ``ambiguous`` (null or duplicate), a hash of id and text."""
    doc_id = col("doc_id").cast("long").alias("id")
    duplicate_ids = save_step(docs.groupBy(doc_id).count().filter("count > 1"))
    return (
        limit_arrow_batch_size(docs)
        .select(pack_row(), doc_id, text_or_empty().alias("text"))
        .join(duplicate_ids, "id", "left")
        .withColumn("ambiguous", col("id").isNull() | col("count").isNotNull())
        .withColumn(
            "key", when(col("ambiguous"), xxhash64("id", "text")).otherwise(col("id"))
        )
        .select("row", "text", "key", "ambiguous")
    )


def _deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.filter("NOT ambiguous").unionByName(
        keyed_docs.filter("ambiguous").dropDuplicates(["key"])
    )


def _build_group_members(
    docs: DataFrame, distinct_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the candidate sets with their group and their shared ``shingles``, sorted by ascending frequency."""
    n_shingles = (
        distinct_sets.agg(F.sum(col("set.size") * col("n_rows"))).first()[0] or 0
    )
    shared = save_step(
        find_shared_shingles(docs, settings.width, n_shingles, settings.sharding)
    )
    prefix_length = (
        size("shingles") - expr(f"(size * {settings.percent} + 99) div 100") + 1
    )
    candidates = save_step(
        shared.join(distinct_sets.select("key", "set.size", "n_rows"), "key").filter(
            prefix_length > 0
        )
    )
    postings = candidates.select("key", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    return save_step(
        skew_join(postings, frequencies, ["shingle"])
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).shingle.alias(
                "shingles"
            )
        )
        .join(candidates.drop("shingles"), "key")
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shingles", 1, prefix_length))
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _assign_group_families(members: DataFrame, percent: int) -> DataFrame:
    """Return one row per group, with its ``family``.

    If two sets are similar, the smaller one has a match within its first ``n_leading`` prefix shingles.
    """
    n_leading = (
        size("shingles")
        - expr(f"(size * {2 * percent} + {99 + percent}) div {100 + percent}")
        + 1
    )
    groups = members.select(
        "group", "size", "prefix", n_leading.alias("n_leading")
    ).distinct()
    postings = groups.select("group", explode("prefix").alias("shingle"))
    families = (
        skew_join(postings, postings.groupBy("shingle").count(), ["shingle"])
        .groupBy("group")
        .agg(F.max(struct("count", "shingle")).shingle.alias("family"))
    )
    return save_step(groups.join(families, "group"))


def _find_candidate_family_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return the unordered family pairs, including self-pairs, that may contain a candidate pair of groups."""
    postings = (
        groups.select(
            "family",
            "size",
            "n_leading",
            posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "family")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            bool_or(col("place") < col("n_leading")).alias("leading"),
        )
    )
    other_postings = postings.toDF(
        "shingle", "other", "other_least", "other_most", "other_leading"
    )
    size_filter = (col("least") <= col("other_most")) & (
        100 * col("most") >= percent * col("other_least")
    )
    pair = least("family", "other").alias("one"), greatest("family", "other").alias(
        "other"
    )
    return (
        skew_join(other_postings, postings.filter("leading"), ["shingle"])
        .filter(size_filter)
        .select(*pair)
        .distinct()
    )


def _block_id(family: Column | str, block_index: Column) -> Column:
    return xxhash64(family, block_index.cast("long"))


def _plan_tiles(
    family_pairs: DataFrame, weights: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each candidate block pair to exactly one tile, keyed by ``host`` and ``turn``.

    ``host`` is the block with the larger weight. The ``guest`` blocks of a tile total about ``block_weight``.
    """
    pairs = family_pairs
    for side in ("one", "other"):
        avg_weight = (col("weight") / col("n_blocks")).alias("weight")
        pairs = (
            skew_join(pairs, weights.withColumnRenamed("family", side), [side])
            .withColumn("piece", explode(sequence(lit(0), col("n_blocks") - 1)))
            .withColumn(
                f"{side}_block",
                struct(avg_weight, _block_id(side, col("piece")).alias("id")),
            )
            .drop("weight", "n_blocks", "piece")
            .repartition(f"{side}_block")
        )
    block_cols = col("one_block"), col("other_block")
    larger = greatest(*block_cols)
    smaller = least(*block_cols)
    unique_pairs = pairs.filter(
        (col("one") != col("other")) | (block_cols[0] <= block_cols[1])
    )
    block_pairs = save_step(
        unique_pairs.select(
            larger.id.alias("host"),
            smaller.id.alias("guest"),
            ceil(smaller.weight).alias("load"),
        )
    )
    tile_counts = block_pairs.groupBy("host").agg(
        ceil(F.sum("load") / block_weight).alias("n_turns")
    )
    tile_index = pmod("guest", "n_turns").alias("turn")
    return save_step(
        skew_join(block_pairs, tile_counts, ["host"]).select(
            "host", tile_index, "guest"
        )
    )


def _compute_similarity_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify all tiles and return their link counts and spanning forest edges."""
    percent = settings.percent
    groups = _assign_group_families(members, settings.percent)
    family_members = skew_join(members, groups.select("group", "family"), ["group"])
    weights = save_step(
        family_members.groupBy("family")
        .agg(F.sum(size("shingles") + _MEMBER_WEIGHT).alias("weight"))
        .withColumn("n_blocks", ceil(col("weight") / settings.block_weight))
    )
    block = _block_id("family", pmod(xxhash64("key"), "n_blocks")).alias("block")
    blocks = save_step(
        skew_join(family_members, weights, ["family"]).select(*members.columns, block)
    )
    tiles = _plan_tiles(
        _find_candidate_family_pairs(groups, percent), weights, settings.block_weight
    )
    left_df = (
        tiles.select("host", "turn", col("host").alias("block"))
        .distinct()
        .join(blocks, "block")
    )
    right_df = tiles.withColumnRenamed("guest", "block").join(blocks, "block")
    return save_step(
        cogroup_in_arrow(
            left_df,
            right_df,
            ["host", "turn"],
            lambda left, right: verify_tile(left, right, percent),
            LINKS_SCHEMA,
        )
    )


def _find_connected_components(
    keyed_docs: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles``, ``n_links`` and its component's ``first`` document."""
    sets = save_step(
        keyed_docs.select(
            "key",
            "row.doc_id",
            shingle_set_fingerprint(col("text"), settings.width).alias("set"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    distinct_sets = save_step(
        sets.filter("set.size > 0")
        .groupBy("set")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("n_rows"),
            F.min(sort_key).alias("first"),
        )
    )
    links = _compute_similarity_links(
        _build_group_members(
            _deduplicate_by_key(keyed_docs.drop("row")), distinct_sets, settings
        ),
        settings,
    )
    with_roots = save_step(
        distinct_sets.join(
            find_component_roots(links, "key", "linked_to").withColumnRenamed(
                "node", "key"
            ),
            "key",
            "left",
        )
        .join(
            links.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
        )
        .withColumns(
            {
                "root": coalesce("root", "key"),
                "n_links": zeroifnull("n_links") + col("n_rows") - 1,
            }
        )
    )
    components = skew_join(
        with_roots.drop("first"),
        with_roots.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return skew_join(
        sets, components.select("set", "n_links", "first"), ["set"], "left"
    ).select(
        "key",
        "doc_id",
        col("set.size").alias("n_shingles"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("first", sort_key).alias("first"),
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (count of other matching rows).

    Each text is ASCII-lowercased and converted to a set of word shingles; a text shorter than the shingle width is
    one shingle. The threshold is inclusive. ``component_id`` is the smallest id in the connected component, and is
    null only if all its ids are null. A null or blank text has an empty set and matches nothing. Long texts are not
    truncated. Duplicate rows are all returned and match each other; sharing an id alone is not a match. Other
    columns are ignored. Empty input returns no rows.
    """
    components = _find_connected_components(_with_document_key(docs), settings)
    return components.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the smallest id in each component. Rows with the same id and text count as one."""
    keyed_docs = _with_document_key(docs)
    canonical_keys = save_step(
        _find_connected_components(keyed_docs, settings)
        .filter("key = first.key")
        .select("key")
        .distinct()
    )
    return unpack_row(
        _deduplicate_by_key(keyed_docs.drop("text")).join(
            canonical_keys, "key", "left_semi"
        )
    )

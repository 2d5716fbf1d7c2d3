"""Sample a training mixture whose token shares follow hierarchical weights, such as domain, language and source.

The token budget is allocated top-down. Siblings split their parent's budget by weight, and any allocation above a
node's capacity is redistributed to its siblings. A shortfall moves to the parent's siblings only when all of the
parent's children are at capacity. Each leaf then samples its documents epoch by epoch, in a seeded random order,
until its budget is met.

The text column is never shuffled. The plan is computed from token counts and yields one cutoff per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from kinseg.llm.frames import save_step, text_or_empty, unpack_row, pack_row, words
from kinseg.operators.relational import skew_join

UNKNOWN = "unknown"
_SAMPLE_KEY_BITS = 52


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that identifies its nodes, and their weights relative to siblings."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, name: Column) -> Column:
        """Return the weight of the named node, falling back to ``default_weight``."""
        cases = [
            when(name == node, float(weight)) for node, weight in self.weights.items()
        ]
        return coalesce(*cases, lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``budget`` tokens or, if that is None, a ``share`` of the corpus's tokens.

    Each document is sampled at most ``max_epochs`` times. ``tokens`` names a column of token counts; word counts
    are used by default.
    """

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    tokens: str | None = None

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, at least one epoch and a budget that is not negative"
            )


def _assign_leaves(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each packed row with its leaf ``path``, ``n_tokens`` and the hash used to derive its sample key."""
    node_names = [
        coalesce(col(level.column).cast("string"), lit(UNKNOWN))
        for level in config.levels
    ]
    n_tokens = col(config.tokens) if config.tokens else size(words(text_or_empty()))
    return docs.select(
        pack_row(),
        array(*node_names).alias("path"),
        greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
    )


def _sample_key(seed: int) -> Column:
    """Return a document's seeded sort key for its leaf's final, partial epoch."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "full_epochs", "identity"), 64 - _SAMPLE_KEY_BITS
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: each node gets its weight times a common rate, capped at its capacity."""
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = (
        col("parent_budget") - F.sum("capacity").over(asc_window) + col("capacity")
    )
    # Round the running total so that budgets are integers and still sum to the parent's budget.
    return (
        nodes.withColumn("rate", remaining_budget / F.sum("weight").over(desc_window))
        .withColumn(
            "exact",
            least("capacity", col("weight") * F.max("rate").over(sibling_window)),
        )
        .withColumn("running", F.round(F.sum("exact").over(asc_window)).cast("long"))
        .withColumn(
            "budget",
            least("capacity", col("running") - lag("running", 1, 0).over(asc_window)),
        )
        .select("path", "supply", "n_docs", "budget")
    )


def _compute_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves = save_step(
        doc_sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
        )
    )
    total_budget = (
        lit(config.budget)
        if config.budget is not None
        else floor(F.sum("supply") * config.share)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.cast("long").alias("budget")
    )
    for depth, level in enumerate(config.levels):
        leaves = leaves.filter(level.weight(col("path")[depth]) > 0)
    for depth, level in enumerate(config.levels):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("supply").alias("supply"), F.sum("n_docs").alias("n_docs"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight(col("path")[depth]),
                    "capacity": col("supply") * config.max_epochs,
                }
            )
        )
        parents = budgets.select(
            col("path").alias("parent"), col("budget").alias("parent_budget")
        )
        budgets = _allocate_sibling_budgets(nodes.join(parents, "parent"))
    return budgets


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per leaf: ``path``, ``supply`` and ``budget`` in tokens, ``full_epochs`` and ``last_ticket``.

    The leaf's partial epoch includes documents whose sample key is at most ``last_ticket``, or none if it is null.
    """
    doc_sizes = save_step(_assign_leaves(docs, config).drop("row")).filter(
        "n_tokens > 0"
    )
    epoch_columns = {
        "full_epochs": expr("budget div supply"),
        "wanted": col("budget") % col("supply"),
    }
    leaves = save_step(
        _compute_leaf_budgets(doc_sizes, config).withColumns(epoch_columns)
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        """Find each leaf's first ``order_col`` where cumulative tokens reach ``wanted``, and the budget left for it."""
        prior_tokens = F.sum("n_tokens").over(
            Window.partitionBy("path").orderBy(order_col)
        ) - col("n_tokens")
        return (
            df.groupBy("path", "wanted", order_col)
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("wanted", col("wanted") - prior_tokens)
            .filter(col("wanted").between(1, col("n_tokens")))
            .drop("n_tokens")
        )

    # Find the key range containing the cutoff, then search within that range, so no task sorts a whole leaf.
    n_ranges = ceil(sqrt("n_docs"))
    bucketed = (
        skew_join(doc_sizes, leaves.filter("wanted > 0"), ["path"])
        .withColumn("ticket", _sample_key(config.seed))
        .withColumn("range", floor(col("ticket") / (1 << _SAMPLE_KEY_BITS) * n_ranges))
    )
    cutoff_range = bucketed.drop("wanted").join(
        find_cutoff(bucketed, "range"), ["path", "range"]
    )
    cutoffs = find_cutoff(cutoff_range, "ticket").select(
        "path", col("ticket").alias("last_ticket")
    )
    return save_step(
        leaves.join(cutoffs, "path", "left").select(
            "path", "supply", "budget", "full_epochs", "last_ticket"
        )
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, plan: DataFrame | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``epoch`` (zero-based), ``n_tokens`` and ``leaf_budget``.

    Documents are never truncated, so a leaf may exceed its budget by less than the length of its last document.
    Duplicate rows each count toward the supply, share a sample key and are sampled together. A null level value maps
    to the node ``unknown``. Documents without tokens and nodes with weight 0 are never sampled. If the budget exceeds
    ``max_epochs`` times the supply, every eligible document is sampled ``max_epochs`` times. The result is
    independent of row order and partitioning, and empty input returns no rows. ``plan`` may be a precomputed result
    of ``plan_mixture`` for the same documents and config.
    """
    planned = skew_join(
        _assign_leaves(docs, config),
        plan_mixture(docs, config) if plan is None else plan,
        ["path"],
    )
    n_epochs = col("full_epochs") + when(
        _sample_key(config.seed) <= col("last_ticket"), 1
    ).otherwise(0)
    epochs = when(
        (col("n_tokens") > 0) & (n_epochs > 0),
        sequence(lit(0), n_epochs.cast("int") - 1),
    )
    output_columns = {
        "epoch": col("epoch"),
        "n_tokens": col("n_tokens"),
        "leaf_budget": col("budget"),
    }
    return unpack_row(planned.withColumn("epoch", explode(epochs)), output_columns)

"""Pipeline that turns a raw corpus into a tokenised training mixture.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage except the
last preserves the input schema. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kinseg.llm import bpe, exact_dedup, jaccard_join, jobs, mixing, toxicity
from kinseg.llm.frames import save_step, unpack_row, pack_row


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Null text is treated as empty, and duplicate rows get the same prediction.
    """
    return toxicity.drop_toxic(docs, jobs.fit_corpus_toxicity_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts, including nulls, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and blank texts are not clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row each time a document is sampled.

    Texts without words are excluded. A null language or source forms its own node in the mixture, and duplicate
    rows are sampled together.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        jobs.domain_by_length().alias("domain"),
        pack_row(),
    )
    return unpack_row(mixing.sample_mixture(packed_df, jobs.MIXTURE_CONFIG))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` with digests of the ids and the decoded text. Null text yields no tokens."""
    return bpe.round_trip(docs, bpe.load_vocabulary()).select(
        "doc_id", *jobs.token_digests(), "ids"
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run each operator with its production settings on a corpus, a folder of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``conversations`` (conv_id, turn, role, text). Long outputs are reported as digests so that two runs can be
compared cheaply; the operators themselves return the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from kinseg.llm import (
    bpe,
    chat,
    exact_dedup,
    jaccard_join,
    kneser_ney,
    mixing,
    quality_rules,
    secret_scan,
    toxicity,
)
from kinseg.llm.frames import text_or_empty

# Sample 80% of the corpus's tokens, upweighting smaller languages and weighting sources equally within a language.
MIXTURE_CONFIG = mixing.MixtureConfig(
    levels=(
        mixing.MixtureLevel(
            "domain", {"note": 0.1, "article": 0.55, "long_read": 0.35}
        ),
        mixing.MixtureLevel(
            "lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default_weight=0.05
        ),
        mixing.MixtureLevel("source"),
    ),
    share=0.8,
    max_epochs=2,
    seed=1,
)


def read_corpus_table(
    spark: SparkSession, corpus_path: str, table_name: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus."""
    return spark.read.parquet(f"{str(corpus_path).rstrip('/')}/{table_name}.parquet")


def domain_by_length() -> Column:
    """Derive the domain (``note``, ``article`` or ``long_read``) from text length, for corpora that lack one."""
    n_bytes = octet_length(text_or_empty())
    return (
        when(n_bytes < 1_000, "note")
        .when(n_bytes < 8_000, "article")
        .otherwise("long_read")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows whose id hashes to the given fold. A row with a null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def exact_copies(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.mark_exact_duplicates(
        read_corpus_table(spark, corpus_path), ["doc_id"]
    )


def fit_corpus_toxicity_model(
    docs: DataFrame, corpus_path: str
) -> toxicity.FactorizationMachine:
    """Train a toxicity model on ``docs`` with the corpus's labels, holding out 25% of the labels for evaluation."""
    labels = read_corpus_table(docs.sparkSession, corpus_path, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~_is_held_out(4, 2)))


def toxicity_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_corpus_table(spark, corpus_path)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, fit_corpus_toxicity_model(docs, corpus_path))
    return scored.select("doc_id", _is_held_out(4, 2), "score", predicted)


def secret_spans(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples.

    Each source is treated as an owner, and each of its documents as one repository.
    """
    findings = secret_scan.find_secrets(
        read_corpus_table(spark, corpus_path), repository="doc_id", owner="source"
    )
    base_kinds = [rule.kind for rule in secret_scan.RULES if rule.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *[
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *[
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and the ``decoded`` text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, corpus_path: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    tokenised = bpe.round_trip(
        read_corpus_table(spark, corpus_path), bpe.load_vocabulary(vocabulary_file)
    )
    return tokenised.select("doc_id", *token_digests())


def similar_documents(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(read_corpus_table(spark, corpus_path))


def language_model_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the corpus, and with a unigram baseline."""
    docs = read_corpus_table(spark, corpus_path).select(
        "doc_id", "text", _is_held_out(5, 1)
    )
    model = kneser_ney.train_language_model(docs.filter("NOT held_out"))
    return kneser_ney.score_texts(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def chat_perspectives(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Render each conversation as one training example per participant, with the spans included in the loss."""
    return chat.render_participant_perspectives(
        read_corpus_table(spark, corpus_path, "conversations")
    )


def quality_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's quality metrics and results for the base rules and its language's certified cutoffs."""
    metrics = quality_rules.measure(
        read_corpus_table(spark, corpus_path), stratum="lang"
    )
    calibration = quality_rules.calibrate(
        metrics, read_corpus_table(spark, corpus_path, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    results = quality_rules.apply_cutoffs(metrics, calibration)
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "level"
    )


def source_mixture(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Sample the corpus according to ``MIXTURE_CONFIG``, returning one row per sampled document and epoch."""
    docs = read_corpus_table(spark, corpus_path).withColumn(
        "domain", domain_by_length()
    )
    return mixing.sample_mixture(docs, MIXTURE_CONFIG).select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "leaf_budget"
    )

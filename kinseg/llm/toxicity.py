"""Score toxicity with a factorization machine, which can learn that two harmless terms are toxic in combination.

Terms are lowercased alphanumeric tokens plus their stems, so that inflected forms share features.
Terms are hashed on the workers. The model is fitted on a bounded sample of labelled rows and then scores every row.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from kinseg.llm.factorization import FactorizationMachine, TrainingConfig, fit
from kinseg.llm.frames import (
    limit_arrow_batch_size,
    save_step,
    text_or_empty,
    unpack_row,
    pack_row,
)
from kinseg.llm.hashing import (
    to_list_array,
    hash_strings,
    is_run_start,
    list_parent_indices,
    slice_by_bytes,
    split_words,
)
from kinseg.operators.kernels import register_pickle_by_value
from kinseg.operators.relational import skew_join

THRESHOLD = 0.3
STEM_LENGTHS = (4, 6)
# Maximum number of rows and bytes of text to sample per class.
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 16 << 20


def _distinct_per_document(
    doc_indices: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | indices)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_term_hashes(texts: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    words = split_words(texts)
    tokens = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    forms = [
        tokens.flatten(),
        *[
            pc.utf8_slice_codeunits(tokens.flatten(), 0, length)
            for length in STEM_LENGTHS
        ],
    ]
    terms = pa.concat_arrays(forms).dictionary_encode()
    terms_by_token = terms.indices.to_numpy().reshape(len(forms), -1).T
    terms_by_word = to_list_array(
        terms_by_token.ravel(), tokens.value_lengths().to_numpy() * len(forms)
    )
    doc_indices, indices = _distinct_per_document(
        list_parent_indices(words.counts), words.indices
    )
    term_ids = terms_by_word.take(indices)
    doc_indices, indices = _distinct_per_document(
        doc_indices.repeat(term_ids.value_lengths().to_numpy()),
        term_ids.flatten().to_numpy(),
    )
    is_nonempty = pc.binary_length(terms.dictionary).to_numpy()[indices] > 0
    hashes = hash_strings(terms.dictionary).view(np.int64)
    return to_list_array(
        hashes[indices[is_nonempty]],
        np.bincount(doc_indices[is_nonempty], minlength=len(texts)),
    )


def _sample_per_class(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample texts in hash order, up to ``max_rows`` rows and ``max_bytes`` bytes per class."""
    eligible = labelled.filter(col("size") <= max_bytes)
    toxic, non_toxic = (
        eligible.filter(cond).orderBy("text_hash").limit(max_rows)
        for cond in ("toxic", "NOT toxic")
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    return (
        toxic.unionByName(non_toxic)
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= max_bytes)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``sample_rows`` untruncated texts and ``sample_bytes`` bytes are sampled per class, and the bias is then
    corrected for the true class sizes. Texts are deduplicated and count as toxic if any of their labels is 1.
    Null IDs and labels are ignored. With no toxic examples (including empty input), every score is 0.
    """
    text = make_valid_utf8(text_or_empty())
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", text.alias("text"), xxhash64(text).alias("text_hash")
    )
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    labelled = save_step(
        skew_join(
            texts.select("doc_id", "text_hash", octet_length("text").alias("size")),
            doc_labels,
            ["doc_id"],
        )
        .groupBy("text_hash")
        .agg(bool_or("toxic").alias("toxic"), F.max("size").alias("size"))
    )
    sample = save_step(
        _sample_per_class(labelled, sample_rows, sample_bytes).select(
            "text_hash", "toxic"
        )
    )

    @arrow_udf("array<long>")
    def terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_term_hashes(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    train_docs = (
        texts.join(broadcast(sample), "text_hash")
        .select("text_hash", "toxic", "text")
        .distinct()
    )
    examples = (
        train_docs.select("text_hash", "toxic", terms_udf("text").alias("terms"))
        .toArrow()
        .sort_by("text_hash")
    )
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    if not is_toxic.any():
        return FactorizationMachine(
            pa.array([], pa.int64()), -math.inf, np.zeros((1 + training.n_factors, 0))
        )
    model = fit(examples["terms"].combine_chunks(), is_toxic, training)
    sample_rates = {
        label: (is_toxic == label).sum() / n
        for label, n in labelled.groupBy("toxic").count().collect()
    }
    return replace(
        model,
        bias=model.bias + math.log((sample_rates.get(False) or 1) / sample_rates[True]),
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic. No other column affects the score.

    Null or empty texts are scored from the bias alone. Long texts are not truncated. Duplicate rows get the same
    score, and empty input returns no rows.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(_extract_term_hashes(texts[chunk]))
                    for chunk in slice_by_bytes(texts)
                ]
            )
        )

    return limit_arrow_batch_size(docs).withColumn(
        "score", score_udf(make_valid_utf8(text_or_empty()))
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns regardless of their names."""
    return unpack_row(
        score_toxicity(docs.select("text", pack_row()), model).filter(
            col("score") < threshold
        )
    )


register_pickle_by_value(__name__)

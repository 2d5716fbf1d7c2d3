"""A second-order factorization machine (Rendle, 2010) over sets of hashed terms.

A document's log-odds are the sum of a bias, a weight for each term, and the dot product of the factor vectors
for each pair of terms. The pairwise interactions are summed in linear time and normalised for document length.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinseg.llm.hashing import to_list_array
from kinseg.operators.kernels import register_pickle_by_value

# Lists are summed in chunks of roughly this many elements to bound memory usage.
_CHUNK_SIZE = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters for full-batch Adam on a fixed schedule.

    Every training term gets parameters, since a term with no signal alone may matter in an interaction. ``sparsity`` is
    an L1 penalty that zeroes most parameters so long documents do not accumulate noise. The decays are L2 penalties.
    """

    n_factors: int = 4
    n_steps: int = 200
    learning_rate: float = 0.3
    sparsity: float = 0.1
    weight_decay: float = 0.05
    factor_decay: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``parameters`` has one column per term: the linear weight followed by the latent factors."""

    terms: pa.Array
    bias: float
    parameters: np.ndarray

    def probabilities(self, documents: pa.ListArray) -> np.ndarray:
        """Predict the positive-class probability for each set of term hashes."""
        return _sigmoid(
            self.bias
            + _forward(self.parameters, _to_term_indices(documents, self.terms))[0]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _to_term_indices(documents: pa.ListArray, terms: pa.Array) -> pa.ListArray:
    """Map each document's hashes to indices in ``terms``, dropping out-of-vocabulary hashes."""
    term_indices = pc.index_in(documents.flatten(), terms)
    doc_indices = (
        pc.list_parent_indices(documents).filter(term_indices.is_valid()).to_numpy()
    )
    return to_list_array(
        term_indices.drop_null(), np.bincount(doc_indices, minlength=len(documents))
    )


def _build_inverted_index(examples: pa.ListArray, n_terms: int) -> pa.ListArray:
    """Map each term to the indices of the examples that contain it."""
    term_indices = examples.flatten().to_numpy()
    doc_indices = np.arange(len(examples), dtype=np.int32).repeat(
        examples.value_lengths().to_numpy()
    )
    return to_list_array(
        doc_indices[np.argsort(term_indices, kind="stable")],
        np.bincount(term_indices, minlength=n_terms),
    )


def _gather_sum(
    index_lists: pa.ListArray, matrix: np.ndarray, map_fn: Callable = map
) -> np.ndarray:
    """Sum the columns of ``matrix`` selected by each index list, using ``map_fn`` to process the lists in chunks."""
    sizes = index_lists.value_lengths().to_numpy()
    indices = index_lists.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    sums = np.zeros((len(matrix), len(sizes)), matrix.dtype)

    def sum_chunk(bounds: tuple[int, int]) -> None:
        start, end = bounds
        non_empty = start + np.flatnonzero(sizes[start:end])
        gathered = matrix.take(indices[offsets[start] : offsets[end]], axis=1)
        sums[:, non_empty] = np.add.reduceat(
            gathered, offsets[non_empty] - offsets[start], axis=1
        )

    list(
        map_fn(
            sum_chunk,
            pairwise(
                [
                    *np.searchsorted(offsets, np.arange(0, len(indices), _CHUNK_SIZE)),
                    len(sizes),
                ]
            ),
        )
    )
    return sums


def _forward(
    parameters: np.ndarray, documents: pa.ListArray, map_fn: Callable = map
) -> tuple[np.ndarray, ...]:
    """Return each document's log-odds (excluding the bias), factor sums and length normalisation coefficient."""
    sums = _gather_sum(
        documents,
        np.vstack([parameters, np.square(parameters[1:]).sum(axis=0)]),
        map_fn,
    )
    length_norm = 1 / np.sqrt(1 + documents.value_lengths().to_numpy())
    return (
        sums[0] + length_norm * (np.square(sums[1:-1]).sum(axis=0) - sums[-1]) / 2,
        sums[1:-1],
        length_norm,
    )


def _compute_gradients(
    bias: float,
    parameters: np.ndarray,
    examples: pa.ListArray,
    inverted_index: pa.ListArray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Compute the gradients of the mean log loss with respect to the bias and the parameters."""
    with ThreadPoolExecutor() as pool:
        log_odds, factor_sums, length_norm = _forward(parameters, examples, pool.map)
        errors = (_sigmoid(bias + log_odds) - labels) / len(labels)
        doc_gradients = np.vstack(
            [errors, errors * length_norm * factor_sums, errors * length_norm],
            dtype=parameters.dtype,
        )
        term_gradients = _gather_sum(inverted_index, doc_gradients, pool.map)
    term_gradients[1:-1] -= term_gradients[-1] * parameters[1:]
    return [errors.sum(), term_gradients[:-1]]


def _adam_step(
    values: np.ndarray, gradient: np.ndarray, moments: np.ndarray, step: int, lr: float
) -> np.ndarray:
    """Apply an Adam update to ``values`` and both ``moments`` in place, and return the per-parameter step size."""
    first_moment, second_moment = moments
    first_moment += 0.1 * (gradient - first_moment)
    second_moment += 0.05 * (np.square(gradient) - second_moment)
    step_size = lr / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
    values -= step_size * first_moment / (1 - 0.9**step)
    return step_size


def fit(
    documents: pa.ListArray, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a factorization machine to sets of term hashes and their boolean labels. Training is deterministic."""
    encoded = documents.flatten().dictionary_encode()
    terms = encoded.dictionary
    examples = to_list_array(encoded.indices, documents.value_lengths().to_numpy())
    # Arrow's memory pool would otherwise retain its peak allocation while training allocates through NumPy.
    pa.default_memory_pool().release_unused()
    inverted_index = _build_inverted_index(examples, len(terms))
    shape = 1 + config.n_factors, len(terms)
    parameters = (
        np.random.default_rng(config.seed)
        .normal(scale=0.02, size=shape)
        .astype(np.float32)
    )
    bias = np.log([(labels.sum() + 0.5) / ((~labels).sum() + 0.5)])
    # Even an uninformative term has gradient noise, which grows with the square root of its frequency.
    noise_scale = np.sqrt(
        1 + _gather_sum(inverted_index, np.array([~labels], np.float32))[0]
    )
    decays = [
        config.weight_decay * noise_scale**2,
        *[config.factor_decay] * config.n_factors,
    ]
    bias_moments = np.zeros((2, 1))
    moments = np.zeros((2, *shape), np.float32)
    for step in range(1, config.n_steps + 1):
        bias_gradient, gradients = _compute_gradients(
            bias[0], parameters, examples, inverted_index, labels
        )
        lr = config.learning_rate * min(
            step / 10, 1, 4 * (1 - step / (config.n_steps + 1))
        )
        _adam_step(bias, bias_gradient, bias_moments, step, lr)
        for row, (values, decay) in enumerate(zip(parameters, decays, strict=True)):
            step_size = _adam_step(
                values, gradients[row], moments[:, row], step, lr
            ) / len(labels)
            # Zeroed factors get no gradient, so delay their L1 penalty until halfway to learn interactions first.
            if row == 0 or 2 * step > config.n_steps:
                shrinkage = config.sparsity * noise_scale * step_size
                values -= np.minimum(np.maximum(values, -shrinkage), shrinkage)
            values /= 1 + decay * step_size
    return FactorizationMachine(terms, float(bias[0]), parameters)


register_pickle_by_value(__name__)

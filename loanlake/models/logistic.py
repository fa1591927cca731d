"""Newton solver that fits multiple L2-regularised logistic regressions in shared passes over the data.

With a few dozen features the Hessian is small, so Newton's method converges in about six passes.
MLlib's L-BFGS needs dozens of passes per model to reach the same precision.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum consecutive iterations without a lower loss or convergence before a fit is considered stalled.
_MAX_ITERATIONS = 30

# Newton's method converges quadratically, so a step this small gives about ten digits of accuracy.
_STEP_TOLERANCE = 1e-5

# Loss increases up to this size are treated as floating-point error.
_LOSS_TOLERANCE = 1e-12


class FitSpec(NamedTuple):
    """A model to fit, identified by its training ``sample`` index and L2 penalty."""

    sample: int
    penalty: float


def fit_logistic(
    examples: DataFrame, num_features: int, specs: Sequence[FitSpec]
) -> dict[FitSpec, list[float]]:
    """Fit one logistic regression per spec and return each model's intercept followed by its weights.

    The objective is the mean log loss plus ``penalty / 2`` times the squared weights. ``examples`` has the columns
    ``sample``, ``label`` and ``inputs`` (an array without nulls), and is scanned once per iteration. Each
    spec's sample must contain both classes. Iterates until all models converge, and raises ``ArithmeticError``
    if any fit stalls.
    """
    if not specs:
        return {}
    l2_penalties = np.array([[0.0] + [spec.penalty] * num_features for spec in specs])
    weights = np.zeros_like(l2_penalties)
    step = np.zeros_like(l2_penalties)
    best_loss = np.full(len(specs), np.inf)
    converged = np.full(len(specs), False)
    stall_counts = np.zeros(len(specs), int)
    while not converged.all():
        trial_weights = weights + step
        loss, gradients, hessians = _compute_loss_and_derivatives(
            examples, [spec.sample for spec in specs], trial_weights
        )
        loss += (l2_penalties * trial_weights**2).sum(axis=1) / 2
        stall_counts = np.where(converged | (loss < best_loss), 0, stall_counts + 1)
        if stall_counts.max() > _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit of {specs[stall_counts.argmax()]} has stalled short of its optimum"
            )
        for index, penalties in enumerate(l2_penalties):
            if not loss[index] <= best_loss[index] + _LOSS_TOLERANCE:
                step[index] /= 2
                continue
            weights[index], best_loss[index] = trial_weights[index], loss[index]
            gradient = gradients[index] + penalties * trial_weights[index]
            hessian = hessians[index] + np.diag(penalties)
            step[index] = -np.linalg.pinv(hessian) @ gradient
            converged[index] = np.abs(step[index]).max() < _STEP_TOLERANCE
    return dict(zip(specs, (weights + step).tolist()))


def _compute_loss_and_derivatives(
    examples: DataFrame, samples: list[int], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each model's mean log loss, gradient and Hessian at ``weights``.

    Each partition is reduced to one set of partial sums per model, which Spark then aggregates.
    """
    num_params = weights.shape[1]
    shape = (len(samples), 2 + num_params + num_params * num_params)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            inputs = (
                batch["inputs"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, num_params - 1)
            )
            design_matrix = np.column_stack([np.ones(batch.num_rows), inputs])
            for index, sample in enumerate(samples):
                sample_mask = batch["sample"].to_numpy() == sample
                rows = design_matrix[sample_mask]
                labels = batch["label"].to_numpy()[sample_mask]
                log_odds = rows @ weights[index]
                softplus = np.logaddexp(0, log_odds)
                probability = np.exp(log_odds - softplus)
                hessian = (rows.T * (probability * (1 - probability))) @ rows
                loss = (softplus - labels * log_odds).sum()
                sums[index] += np.concatenate(
                    [[len(rows), loss], (probability - labels) @ rows, hessian.ravel()]
                )
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        examples.mapInArrow(aggregate_partition, "place bigint, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    )
    sums = np.array([total for _, total in sorted(totals)]).reshape(shape)
    means = sums[:, 1:] / sums[:, :1]
    return (
        means[:, 0],
        means[:, 1 : 1 + num_params],
        means[:, 1 + num_params :].reshape(-1, num_params, num_params),
    )

"""Executor-side least-squares regression on Arrow batches.

Rows are reduced to a fixed-size :class:`QRSummary`. Summaries are mergeable, so one model can be fitted
across many tasks, or updated incrementally each month. They store a QR factor rather than the normal
equations, which would square the condition number; products with sparse sales have nearly collinear inputs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# An input with a population standard deviation below this is treated as constant: scale 1, coefficient 0.
MIN_STDDEV = 1e-9
# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-6

MODEL_SCHEMA = (
    "train_rows bigint, intercept double, "
    "means array<double>, scales array<double>, coefficients array<double>"
)
SUMMARY_SCHEMA = "row_count bigint, means array<double>, factor array<double>"

GroupFunction = Callable[[pa.Table], pa.Table]


class LinearModel(NamedTuple):
    """A linear model on standardised inputs."""

    train_rows: int
    intercept: float
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self.means) / self.scales @ self.coefficients + self.intercept


class QRSummary(NamedTuple):
    """Sufficient statistics for a least-squares fit on rows of inputs and a label.

    ``factor`` is the upper-triangular R from the QR decomposition of the mean-centred rows.
    """

    row_count: int
    means: np.ndarray
    factor: np.ndarray


def summarize(matrix: np.ndarray) -> QRSummary:
    """Compute the QR summary of a matrix whose last column is the label."""
    # Subtracting the first row makes a constant column exactly zero, regardless of its magnitude.
    offsets = matrix - matrix[0]
    mean_offset = offsets.mean(axis=0)
    return QRSummary(
        len(matrix),
        matrix[0] + mean_offset,
        np.linalg.qr(offsets - mean_offset, mode="r"),
    )


def merge(left: QRSummary | None, right: QRSummary) -> QRSummary:
    """Merge two summaries into one that covers the rows of both."""
    if left is None:
        return right
    row_count = left.row_count + right.row_count
    mean_diff = right.means - left.means
    correction_row = mean_diff * np.sqrt(left.row_count / row_count * right.row_count)
    factor = np.linalg.qr(
        np.vstack([left.factor, right.factor, correction_row]), mode="r"
    )
    return QRSummary(
        row_count, left.means + mean_diff * (right.row_count / row_count), factor
    )


def solve_least_squares(summary: QRSummary) -> LinearModel:
    """Fit by ordinary least squares, choosing the minimum-norm solution if the fit is not unique."""
    inputs = summary.factor[:, :-1]
    label = summary.factor[:, -1]
    stddevs = np.linalg.norm(inputs, axis=0) / np.sqrt(summary.row_count)
    non_constant = stddevs >= MIN_STDDEV
    scales = np.where(non_constant, stddevs, 1.0)
    coefficients = np.zeros(len(scales))
    coefficients[non_constant] = np.linalg.lstsq(
        (inputs / scales)[:, non_constant], label, rcond=RANK_TOLERANCE
    )[0]
    return LinearModel(
        summary.row_count, summary.means[-1], summary.means[:-1], scales, coefficients
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    inputs = table["inputs"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    inputs = np.where(np.isfinite(inputs), inputs, 0.0).reshape(len(table), -1)
    return np.column_stack([inputs, table["label"].to_numpy()])


def _to_arrow_row(record: LinearModel | QRSummary) -> dict[str, pa.Array]:
    return {
        name: pa.array([value.ravel() if isinstance(value, np.ndarray) else value])
        for name, value in record._asdict().items()
    }


def _build_model_row(
    table: pa.Table, keys: Sequence[str], train_mask: np.ndarray, model: LinearModel
) -> dict:
    last_train_date = table["date"].to_numpy()[train_mask].max(keepdims=True)
    return {
        **{key: table[key][:1] for key in keys},
        "trained_through": pa.array(last_train_date),
        **_to_arrow_row(model),
    }


def make_series_fitter(
    keys: Sequence[str], passthrough_cols: Sequence[str]
) -> GroupFunction:
    """Build a grouped-map function that fits one series and returns its model with all daily predictions."""

    def fit_series(table: pa.Table) -> pa.Table:
        matrix = _to_matrix(table)
        train_mask = table["training"].to_numpy()
        model = solve_least_squares(summarize(matrix[train_mask]))
        predictions = table.select(passthrough_cols).append_column(
            "predicted", pa.array(model.predict(matrix[:, :-1]))
        )
        nested = pa.ListArray.from_arrays(
            [0, len(predictions)], predictions.to_struct_array().combine_chunks()
        )
        return pa.table(
            {**_build_model_row(table, keys, train_mask, model), "days": nested}
        )

    return fit_series


def make_walk_forward_fitter(
    passthrough_cols: Sequence[str], min_rows: int
) -> GroupFunction:
    """Build a grouped-map function that predicts each ``period`` of one series from all earlier periods."""

    def fit_walk_forward(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        period_starts = np.unique(table["period"].to_numpy(), return_index=True)[1]
        train_summary = None
        train_rows = []
        predicted = []
        for start, period_matrix in zip(
            period_starts, np.split(_to_matrix(table), period_starts[1:])
        ):
            if start >= min_rows:
                train_rows += [start] * len(period_matrix)
                predicted += (
                    solve_least_squares(train_summary)
                    .predict(period_matrix[:, :-1])
                    .tolist()
                )
            train_summary = merge(train_summary, summarize(period_matrix))
        scored = table.select(passthrough_cols).slice(len(table) - len(predicted))
        scored = scored.append_column("train_rows", pa.array(train_rows, pa.int64()))
        return scored.append_column("predicted", pa.array(predicted, pa.float64()))

    return fit_walk_forward


def summarize_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one summary, holding only one batch in memory at a time."""
    merged = None
    for batch in filter(len, batches):
        merged = merge(merged, summarize(_to_matrix(pa.table(batch))))
    if merged is not None:
        yield pa.record_batch(_to_arrow_row(merged))


def _merge_summaries(summaries: pa.Table) -> QRSummary:
    merged = None
    for row in summaries.to_pylist():
        means = np.array(row["means"])
        merged = merge(
            merged,
            QRSummary(
                row["row_count"], means, np.reshape(row["factor"], (-1, len(means)))
            ),
        )
    return merged


def merge_summaries(summaries: pa.Table) -> pa.Table:
    """Merge a group of summaries into one."""
    return pa.table(_to_arrow_row(_merge_summaries(summaries)))


def solve_summaries(summaries: pa.Table) -> pa.Table:
    """Fit one model to a group of summaries."""
    return pa.table(_to_arrow_row(solve_least_squares(_merge_summaries(summaries))))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

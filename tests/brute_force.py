"""Naive reference implementations using dense matrices, plain loops and sequential updates."""

import hashlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

from clickstat.roles import CLICK_LOG


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def hash_bucket(key):
    return int(hashlib.md5(f"2615:{key}".encode()).hexdigest()[:8], 16) % 100


def start_weights(data_dir, num_slots):
    weights_by_slot = {
        row["slot"]: row["weight"] for row in load(data_dir, "start_weights")
    }
    return np.array([weights_by_slot.get(slot, 0.0) for slot in range(num_slots)])


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def standardise(column, train):
    std = column[train].std() if np.ptp(column[train]) else 0
    return (column - column[train].mean()) / std if std else np.zeros(len(column))


def impute_counter(rows, name, train):
    observed = sorted(
        row[name]
        for row, is_train in zip(rows, train)
        if is_train and row[name] is not None
    )
    median = observed[(len(observed) - 1) // 2]
    return np.array([median if row[name] is None else row[name] for row in rows], float)


def bucket_rare_categories(rows, name, train, top_n=3):
    counts = Counter(row[name] for row, is_train in zip(rows, train) if is_train)
    ranked = sorted(counts, key=lambda v: (-counts[v], v is None, (v or "").encode()))
    mode = [value for value in ranked if value is not None][0]
    imputed = [mode if row[name] is None else row[name] for row in rows]
    return [value if value in ranked[:top_n] else "rare" for value in imputed]


def one_hot_encode(values, train):
    """Map each distinct non-null training value to its 0/1 indicator column."""
    levels = sorted(
        {
            value
            for value, is_train in zip(values, train)
            if is_train and value is not None
        }
    )
    return {
        level: np.array([value == level for value in values], float) for level in levels
    }


def compute_term_values(rows, terms):
    """Compute the scaled value of each model term for each row, directly from the definition."""

    def evaluate_term(row, term):
        feature = term["feature"]
        if not term["spread"] or feature not in ("bias", *CLICK_LOG.features):
            return 0.0
        if feature == "bias":
            x = 1
        elif row[feature] is None:
            x = term["if_null"]
        elif feature in CLICK_LOG.numeric:
            x = row[feature]
        elif term["token"] == "rare":
            x = (feature, row[feature]) not in known_tokens
        else:
            x = row[feature] == term["token"]
        return (x - term["center"]) / term["spread"]

    known_tokens = {
        (term["feature"], term["token"]) for term in terms if term["token"] != "rare"
    }
    return np.array([[evaluate_term(row, term) for term in terms] for row in rows])


@dataclass
class DenseDataset:
    """A dense design matrix with its feature names, labels and training mask."""

    slots: list
    x: np.ndarray
    labels: list
    train: np.ndarray

    @classmethod
    def encode(cls, rows, train=None, top_n=3, transform=lambda values: values):
        if train is None:
            train = np.array([hash_bucket(row["impression_id"]) >= 20 for row in rows])
        columns = {("bias", None): np.ones(len(rows))}
        for name in CLICK_LOG.numeric:
            columns[name, None] = standardise(
                transform(impute_counter(rows, name, train)), train
            )
        for name in CLICK_LOG.categorical:
            buckets = bucket_rare_categories(rows, name, train, top_n)
            for token, column in one_hot_encode(buckets, train).items():
                columns[name, token] = standardise(column, train)
        return cls.of(columns, rows, train)

    @classmethod
    def of(cls, columns, rows, train):
        matrix = np.column_stack(list(columns.values()))
        return cls(list(columns), matrix, [row["label"] for row in rows], train)

    def labelled(self, train=True):
        mask = (self.train == train) & np.array(
            [label in (0, 1) for label in self.labels]
        )
        return self.x[mask], np.array(self.labels, float)[mask]

    def loss(self, weights, train=True, as_published=False):
        x, y = self.labelled(train)
        return float(
            np.logaddexp(0, -(y if as_published else 2 * y - 1) * (x @ weights)).mean()
        )

    def losses(self, weights, as_published=False):
        return self.loss(weights, True, as_published), self.loss(
            weights, False, as_published
        )

    def gradient(self, weights):
        x, y = self.labelled()
        return x.T @ (sigmoid(x @ weights) - y) / len(y)

    def confusion(self, weights):
        x, y = self.labelled(train=False)
        y_pred = sigmoid(x @ weights) >= 0.5
        return [
            int(np.sum((y == a) & (y_pred == b)))
            for a, b in ((1, 1), (1, 0), (0, 1), (0, 0))
        ]

    def descend(
        self,
        num_steps,
        learning_rate,
        initial_weights=None,
        ridge=0.0,
        lasso=0.0,
        as_published=False,
    ):
        """Run gradient descent and return the weights after each step."""
        weights = (
            np.zeros(len(self.slots)) if initial_weights is None else initial_weights
        )
        history = []
        for _ in range(num_steps):
            penalised_weights = np.r_[0, weights[1:]]
            if as_published:
                penalty = (
                    2 * ridge * penalised_weights.sum()
                    + lasso * np.abs(penalised_weights).sum()
                )
            else:
                penalty = 2 * ridge * penalised_weights + lasso * np.sign(
                    penalised_weights
                )
            weights = weights - learning_rate * (self.gradient(weights) + penalty)
            history.append(weights)
        return history

    def ridge_minimum(self, ridge, balanced=False):
        """Minimise the L2-regularised loss by damped Newton steps, using conjugate gradients."""
        x, y = self.labelled()
        sample_weight = (
            np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
            if balanced
            else 1 / len(y)
        )
        l2_diagonal = np.r_[0, np.full(x.shape[1] - 1, 2 * ridge)]
        weights = np.zeros(x.shape[1])
        for iteration in range(100):
            p = sigmoid(x @ weights)
            residual = x.T @ (sample_weight * (p - y)) + l2_diagonal * weights
            if residual @ residual < 1e-16:
                return weights
            newton_step = 0 * weights
            direction = residual
            tolerance = 1e-4 * (residual @ residual)
            while (squared_norm := residual @ residual) > tolerance:
                hessian_product = (
                    x.T @ (sample_weight * p * (1 - p) * (x @ direction))
                    + l2_diagonal * direction
                )
                alpha = squared_norm / (direction @ hessian_product)
                newton_step = newton_step + alpha * direction
                residual = residual - alpha * hessian_product
                direction = residual + residual @ residual / squared_norm * direction
            weights = weights - (0.5 if iteration < 5 else 1) * newton_step
        raise AssertionError("The brute-force solver did not converge")

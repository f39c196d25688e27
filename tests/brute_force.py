"""Single-machine reference implementations for validating the distributed results."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd

from riskloom.schemas.credit import FEATURES, LABEL
from riskloom.sources.inputs import get_input_path


def read(data_dir, name):
    return pd.read_parquet(get_input_path(data_dir, name)).replace(
        [np.inf, -np.inf], np.nan
    )


def filter_labelled(df):
    return df[df[LABEL].isin([0, 1])]


def filter_trainable(df):
    return filter_labelled(df[df["age"].between(18, 120)])


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def brier(labels, scores):
    return float(np.mean((np.asarray(scores) - np.asarray(labels)) ** 2))


def recall_threshold(labels, scores, recall):
    positives_desc = sorted(np.asarray(scores)[np.asarray(labels) == 1], reverse=True)
    return positives_desc[math.ceil(Fraction(str(recall)) * len(positives_desc)) - 1]


def quantile_bounds(values, lower_quantile, upper_quantile):
    """Return the lower and upper bounds allowed for an approximate quantile."""
    sorted_values = np.sort(values)
    ranks = (
        math.floor(lower_quantile * len(sorted_values)),
        math.ceil(upper_quantile * len(sorted_values)) + 1,
    )
    return sorted_values[np.clip(ranks, 1, len(sorted_values)) - 1]


class NewtonLogisticRegression:
    """Class-balanced, L2-regularised logistic regression fitted by Newton's method. The last coefficient is the intercept."""

    def __init__(self, train, features=FEATURES, c=1.0):
        self.features = list(features)
        self.fills = train[self.features].median().fillna(0.0)
        imputed_df = train[self.features].fillna(self.fills)
        self.means = imputed_df.mean()
        self.scales = imputed_df.std(ddof=0).where(imputed_df.nunique() > 1, 1.0)

        design = self._design(train)
        labels = train[LABEL].to_numpy(int)
        weights = len(labels) / (2 * np.bincount(labels))[labels]
        penalty = np.diag([1 / c] * len(self.features) + [0.0])
        self.coefficients = np.zeros(design.shape[1])
        for _ in range(40):
            probabilities = self.predict(train)
            gradient = (
                design.T @ (weights * (probabilities - labels))
                + penalty @ self.coefficients
            )
            hessian = (
                design.T
                @ (design * (weights * probabilities * (1 - probabilities))[:, None])
                + penalty
            )
            self.coefficients -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-8

    def predict(self, df):
        return np.exp(-np.logaddexp(0, -self._design(df) @ self.coefficients))

    def _design(self, df):
        scaled_df = (df[self.features].fillna(self.fills) - self.means) / self.scales
        return np.column_stack([scaled_df.to_numpy(float), np.ones(len(df))])

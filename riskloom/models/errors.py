"""Exceptions and warnings for model loading and training."""


class ModelNotFoundError(LookupError):
    """The requested model version or saved model does not exist."""


class TrainingDataError(ValueError):
    """The training data is unsuitable for fitting a model."""


class ConvergenceWarning(UserWarning):
    """Training reached the iteration limit before converging, so the coefficients may be suboptimal."""

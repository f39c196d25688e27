"""Default-risk models trained by this library, and the service's pretrained churn models."""

# Name of the intercept term in every model terms table.
INTERCEPT = "(intercept)"

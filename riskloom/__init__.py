"""Credit-risk and churn scoring as Spark jobs.

Jobs are defined in ``plans`` and ``streaming``. They are composed from ``sources`` (reading and writing),
``operators`` (DataFrame transformations), ``functions`` (column expressions) and ``models``.
"""

__version__ = "0.1.0"

"""Per-user feature tables and classifiers from behavioural event logs, on Spark."""

__version__ = "0.1.0"

"""Splitting, training, evaluating, tuning and stacking binary classifiers with Spark ML."""

"""Regressors, classifiers and clusterers that are fitted on distributed tables."""

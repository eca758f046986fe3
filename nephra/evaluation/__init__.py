"""Evaluation metrics for tables of model scores and outcomes."""

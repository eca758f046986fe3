"""Restartable batch jobs with file-based inputs and outputs."""

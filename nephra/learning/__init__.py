"""Training, tuning and scoring of the kidney-injury classifiers."""

"""Build the ML-ready dataset from raw batches: lookup joins, imputation, features and label encoding."""

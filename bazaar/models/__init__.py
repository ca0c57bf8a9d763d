"""Training sets, splits, MLlib classifiers and their evaluation."""

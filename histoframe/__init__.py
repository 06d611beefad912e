"""histoframe: Spark jobs for labelled cell-patch image studies.

The package merges and validates label files, decodes patch images, splits
patients into train/validation/test without leakage, prepares pixel
features, fits and tunes classifiers, and evaluates recorded class
probabilities (macro metrics, confusion matrices, threshold sweeps, cohort
probes and scorecards). Every job is a DataFrame-in, DataFrame-out Spark
plan; Python runs inside tasks only for pixel and model arithmetic.
"""

__all__ = ["session"]

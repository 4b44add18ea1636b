"""Regression building blocks on Spark ML: a seeded, partition-independent split,
feature assembly and scaling, gradient-boosted trees, grid search with
cross-validation, metrics, persistence and scoring."""

from indicata.models.regression import (
    assemble_features, cross_validate, first_trees, fit_gbt, fit_pipeline, fit_scaler, fit_tuned_pipeline, group_rows,
    hash_fraction, land_rows, persist_sized, regression_metrics, save_load_model, scale_features, score,
    split_train_validation,
)

__all__ = [
    "assemble_features", "cross_validate", "first_trees", "fit_gbt", "fit_pipeline", "fit_scaler",
    "fit_tuned_pipeline", "group_rows", "hash_fraction", "land_rows", "persist_sized", "regression_metrics",
    "save_load_model", "scale_features", "score", "split_train_validation",
]

"""DataFrame operators: preparation, profiling, metrics, joins and the classifier."""

from gradewise.operators.joins import lookup_join
from gradewise.operators.metrics import class_scores, confusion_counts, evaluate, majority_scores
from gradewise.operators.model import (
    coefficients,
    describe_model,
    fill_values,
    fit_classifier,
    load_model,
    model_features,
    predict,
    save_model,
    select_model,
)
from gradewise.operators.prepare import (
    apply_fill,
    assemble_features,
    cast_features,
    feature_columns,
    fill_means,
    impute_mean,
    normalize_headers,
    require_label,
    split,
    with_side,
)

__all__ = [
    "lookup_join",
    "class_scores",
    "confusion_counts",
    "evaluate",
    "majority_scores",
    "coefficients",
    "describe_model",
    "fill_values",
    "fit_classifier",
    "load_model",
    "model_features",
    "predict",
    "save_model",
    "select_model",
    "apply_fill",
    "assemble_features",
    "cast_features",
    "feature_columns",
    "fill_means",
    "impute_mean",
    "normalize_headers",
    "require_label",
    "split",
    "with_side",
]

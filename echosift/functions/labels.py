"""Column expressions for class labels and for predictions derived from target probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

from echosift.schema import CLUTTER, LABELS, TARGET

DECISION_THRESHOLD = 0.5


def has_label(label: str) -> Column:
    """Check whether the row's label exactly matches ``label``."""
    return col("label") == label


def is_labelled() -> Column:
    """Check whether the row's label exactly matches one of the two classes."""
    return col("label").isin(*LABELS)


def has_probability() -> Column:
    """Check whether the row's target probability is in [0, 1]."""
    return col("target_probability").between(0.0, 1.0)


def calls_target(probability: str = "target_probability") -> Column:
    """Check whether the probability predicts a target, i.e. is strictly above the decision threshold."""
    return col(probability) > DECISION_THRESHOLD


def label_for(is_target: Column) -> Column:
    """Map a boolean flag to its class label, preserving nulls."""
    return when(is_target, TARGET).when(~is_target, CLUTTER)


def prediction(probability: str = "target_probability") -> Column:
    """Return the predicted label for a target probability."""
    return label_for(calls_target(probability))


def confidence(probability: str = "target_probability") -> Column:
    """Return the probability of the predicted class."""
    return greatest(col(probability), 1 - col(probability))

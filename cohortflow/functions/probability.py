"""Numerically stable conversion of model outputs to probabilities, classes and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function, which saturates at 0 and 1 for extreme margins."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of a 0/1 label given a margin."""
    neg_signed_margin = margin * (1 - 2 * label)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _shifted_exp(logits: Column) -> Column:
    return F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))


def softmax(logits: Column) -> Column:
    """Convert an array of logits to class probabilities."""
    exp_logits = _shifted_exp(logits)
    totals = F.array_repeat(array_sum(exp_logits), F.size(logits))
    return F.zip_with(exp_logits, totals, lambda exp_logit, total: exp_logit / total)


def argmax(logits: Column) -> Column:
    """Return the zero-based index of the largest element, or the lowest such index on a tie."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return the negative log of the softmax probability of class ``label``."""
    return F.log(array_sum(_shifted_exp(logits))) + (
        F.array_max(logits) - F.get(logits, label)
    )

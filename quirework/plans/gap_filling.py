"""Impute a missing catalogue field and evaluate the predictions on held-out data."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from quirework.functions.text import Tokenizer
from quirework.operators.learning import gaps
from quirework.plans.reports import Reports
from quirework.scratch import materialize

LOG = logging.getLogger(__name__)

MODELS = {
    "language": (
        gaps.predict_languages,
        partial(gaps.held_out_accuracy, field="language"),
    ),
    "author": (gaps.attribute_authors, partial(gaps.held_out_accuracy, field="author")),
    "year": (gaps.estimate_years, gaps.held_out_year_error),
}


def impute_missing_values(
    books: DataFrame, tokenizer: Tokenizer, field: str
) -> Reports:
    """Return the ``predictions`` and ``held_out_quality`` reports for a field in ``MODELS``."""
    predict, evaluate = MODELS[field]
    predictions = materialize(predict(books, tokenizer), "predictions")
    metrics = evaluate(predictions)
    LOG.info("%s model: %s", field, metrics.first().asDict())
    return {"predictions": predictions, "held_out_quality": metrics}

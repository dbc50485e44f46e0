"""Imputation of missing catalogue metadata (language, author and year) from a book's terms.

Each model is a table with one row per informative term, so scoring takes one join regardless of
the number of languages or authors. A fifth of the books, selected by text length, is held out
from training and also scored, so the caller can evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    max_by,
    size,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from quirework.functions import headers
from quirework.functions.text import Tokenizer
from quirework.operators.joins import LookupTable
from quirework.operators.projection import select_without_inlining
from quirework.scratch import materialize

HOLDOUT_MODULUS = 5
PLAUSIBLE_YEARS = (1970, 2030)

# Pseudo-count that smooths towards the corpus variance, so rare terms do not look overly precise.
PRIOR_BOOKS = 2


def _build_examples(books: DataFrame, tokenizer: Tokenizer, label: Column) -> DataFrame:
    """Return the books that have terms, with their header label and train/holdout flags."""
    examples = select_without_inlining(
        books,
        "file_name",
        stated=label,
        held_out=length("text") % HOLDOUT_MODULUS == 0,
        terms=array_distinct(tokenizer.terms(col("text"))),
    )
    is_train = col("stated").isNotNull() & ~col("held_out")
    return materialize(
        examples.filter(size("terms") > 0).withColumn("trains", is_train), "examples"
    )


def _join_model_terms(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Join the model to the terms of each book outside the training set."""
    terms = examples.filter(~col("trains")).select(
        "file_name", explode("terms").alias("word")
    )
    return LookupTable(model, ["word"]).attach(terms)


def _classify(examples: DataFrame, min_books: int) -> tuple[DataFrame, LookupTable]:
    """Return a ``predicted`` label for each non-training book, and the candidate labels.

    Each term votes for the label it correlates with most strongly. Votes are weighted by the
    fourth power of the correlation, so a few terms distinctive of an author outweigh many terms
    from a shared topic. Books with no votes fall back to the most frequent label.
    """
    training = examples.filter("trains")
    label_counts = training.groupBy("stated").agg(count("*").alias("label_books"))
    labels = LookupTable(
        label_counts.filter(col("label_books") >= min_books), ["stated"]
    )
    top_label = F.min(struct(-col("label_books"), "stated"))["stated"]
    total, fallback = labels.table.agg(
        zeroifnull(F.sum("label_books")), top_label
    ).first()

    cooccurrences = materialize(
        labels.attach(training)
        .select("stated", "label_books", explode("terms").alias("word"))
        .groupBy("word", "stated", "label_books")
        .agg(count("*").alias("both")),
        "term-labels",
    )
    doc_freq = cooccurrences.groupBy("word").agg(F.sum("both").alias("term_books"))
    doc_freq = LookupTable(
        doc_freq.filter(col("term_books") > 1), ["word"], uses="term_books"
    )

    # Squared phi coefficient, discounted by one book so a single co-occurrence carries no weight.
    term_books = col("term_books").cast("double")
    label_books = col("label_books")
    covariance = (col("both") - 1.0) * total - term_books * label_books
    denominator = (
        term_books * label_books * (total - term_books + 1) * (total - label_books + 1)
    )
    vote = struct(
        F.pow(covariance * covariance / denominator, 2).alias("vote"), "stated"
    )
    model = (
        doc_freq.attach(cooccurrences.filter(col("both") > 1))
        .filter(covariance > 0)
        .groupBy("word")
        .agg(F.max(vote).alias("best"))
        .select("word", "best.vote", col("best.stated").alias("label"))
    )

    best_labels = (
        _join_model_terms(examples, model)
        .groupBy("file_name", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("file_name")
        .agg(max_by("label", struct("votes", "label")).alias("label"))
    )
    predicted = coalesce("label", lit(fallback).cast("string")).alias("predicted")
    scored = examples.filter(~col("trains")).join(best_labels, "file_name", "left")
    return scored.select("file_name", "stated", predicted), labels


def predict_languages(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Predict a lower-case language for each book that is missing one or is held out."""
    examples = _build_examples(books, tokenizer, lower(headers.language(col("text"))))
    predictions, _ = _classify(examples, min_books=1)
    return predictions.toDF("file_name", "stated_language", "predicted_language")


def attribute_authors(
    books: DataFrame, tokenizer: Tokenizer, min_books: int = 5
) -> DataFrame:
    """Predict an author for anonymous books and for held-out books by candidate authors.

    Candidates are authors with at least ``min_books`` training books.
    """
    examples = _build_examples(books, tokenizer, headers.author(col("text")))
    predictions, candidates = _classify(examples, min_books)
    is_eligible = col("stated").isNull() | col("label_books").isNotNull()
    return (
        candidates.attach(predictions, "left")
        .filter(is_eligible)
        .select(predictions.columns)
        .toDF("file_name", "stated_author", "predicted_author")
    )


def estimate_years(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Estimate a release year for each book that is missing a plausible one or is held out.

    The estimate is a weighted average of the mean years of the book's terms. A term's weight is
    ``(corpus variance / term variance - 1) ** 3``, which favours terms used in a narrow range of
    years. The median year acts as a prior with a weight of one.
    """
    year = headers.release_year(col("text"))
    examples = _build_examples(
        books, tokenizer, when(year.between(*PLAUSIBLE_YEARS), year)
    )
    training = examples.filter("trains")
    median, variance = training.agg(F.median("stated"), var_pop("stated")).first()
    variance = variance or 1.0

    doc_freq = count("*")
    term_variance = (doc_freq * var_pop("stated") + PRIOR_BOOKS * variance) / (
        doc_freq - 1 + PRIOR_BOOKS
    )
    model = (
        training.select("stated", explode("terms").alias("word"))
        .groupBy("word")
        .agg(
            avg("stated").alias("year"),
            F.pow(variance / term_variance - 1, 3).alias("weight"),
        )
        .filter(col("weight") > 0)
    )
    baseline = lit(median).cast("double")
    shift = F.sum(col("weight") * (col("year") - baseline)) / (F.sum("weight") + 1)
    shifts = (
        _join_model_terms(examples, model)
        .groupBy("file_name")
        .agg(shift.alias("shift"))
    )
    return (
        examples.filter(~col("trains"))
        .join(shifts, "file_name", "left")
        .select(
            "file_name",
            col("stated").alias("stated_year"),
            (baseline + zeroifnull("shift")).alias("predicted_year"),
        )
    )


def held_out_accuracy(predictions: DataFrame, field: str) -> DataFrame:
    """Return the number of held-out books and the prediction accuracy for ``field``."""
    is_correct = col(f"stated_{field}") == col(f"predicted_{field}")
    return predictions.agg(
        count(f"stated_{field}").alias("held_out_books"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )


def held_out_year_error(estimates: DataFrame) -> DataFrame:
    """Return the number of held-out books and the mean absolute error in years."""
    abs_error = F.abs(col("stated_year") - col("predicted_year"))
    return estimates.agg(
        count("stated_year").alias("held_out_books"),
        avg(abs_error).alias("mean_absolute_error"),
    )

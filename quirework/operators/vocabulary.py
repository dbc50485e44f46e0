"""Corpus vocabulary statistics: collocations, yearly trends and per-language summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    size,
    when,
)

from quirework.functions.text import Tokenizer, build_bigrams
from quirework.operators.catalogue import (
    SUBTOTAL_LABEL,
    extract_header_fields,
    fill_missing_label,
)
from quirework.operators.joins import LookupTable
from quirework.operators.projection import select_without_inlining
from quirework.operators.weighting import (
    document_frequency,
    term_counts,
    tokenize_terms,
)
from quirework.scratch import materialize

LENGTH_PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2 ** 14 registers give a distinct count with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def _get_texts_with_year(books: DataFrame) -> DataFrame:
    return extract_header_fields(books, "release_year", keep=["text"]).dropna(
        subset="release_year"
    )


def _get_texts_with_language(books: DataFrame) -> DataFrame:
    texts = extract_header_fields(books, "language", keep=["text"])
    return texts.withColumn("language", fill_missing_label(col("language")))


def term_collocations(
    books: DataFrame, tokenizer: Tokenizer, min_count: int = 5
) -> DataFrame:
    """Return bigrams with their ``lift``: observed frequency over that expected by chance."""
    terms = select_without_inlining(books, terms=tokenizer.terms(col("text")))
    bigram_counts = materialize(
        terms.select(inline(build_bigrams(col("terms"))))
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("pair_count")),
        "term-pairs",
    )
    marginals = (
        bigram_counts.selectExpr(
            "stack(2, first_word, pair_count, 0L, second_word, 0L, pair_count)"
        )
        .toDF("word", "opens", "closes")
        .groupBy("word")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
        .withColumn("pairs", greatest("opens", "closes"))
    )
    lookup = LookupTable(marginals, ["word"], uses="pairs")
    total_pairs = lookup.table.agg(F.sum("opens").cast("double")).scalar()
    pairs = bigram_counts.filter(col("pair_count") >= min_count)
    for side, marginal_col in (("first", "opens"), ("second", "closes")):
        with_marginals = lookup.attach(pairs.withColumn("word", col(f"{side}_word")))
        pairs = with_marginals.select(
            *pairs.columns, col(marginal_col).alias(f"{side}_total")
        )
    lift = col("pair_count") * total_pairs / col("first_total") / col("second_total")
    return pairs.select("first_word", "second_word", "pair_count", lift.alias("lift"))


def term_trends(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each term's occurrences, book count and rate per million terms, by release year."""
    usage = materialize(
        term_counts(_get_texts_with_year(books), tokenizer, ["release_year"])
        .groupBy("release_year", "word")
        .agg(F.sum("word_freq").alias("occurrences"), count("*").alias("book_count")),
        "term-usage",
    )
    # Safe to broadcast: one row per four-digit year.
    totals = usage.groupBy("release_year").agg(F.sum("occurrences").alias("total"))
    rate = col("occurrences") * 1e6 / col("total")
    return usage.join(broadcast(totals), "release_year").select(
        *usage.columns, rate.alias("per_million")
    )


def vocabulary_growth(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count new terms per release year, with cumulative vocabulary size and occurrences."""
    tokenized = select_without_inlining(
        _get_texts_with_year(books), "release_year", terms=tokenizer.terms(col("text"))
    )
    # An empty-string sentinel carries each book's length, so one pass computes both metrics.
    exploded_terms = explode(array_append("terms", "")).alias("word")
    is_sentinel = col("word") == ""
    yearly_counts = (
        tokenized.withColumn("length", size("terms"))
        .select("release_year", "length", exploded_terms)
        .groupBy("word", when(is_sentinel, col("release_year")))
        .agg(
            F.min("release_year").alias("release_year"), F.sum("length").alias("length")
        )
        .groupBy("release_year")
        .agg(
            count_if(~is_sentinel).alias("new_terms"),
            F.sum(when(is_sentinel, col("length"))).alias("occurrences"),
        )
    )
    # An unpartitioned window is safe here: one row per four-digit year.
    cumulative_window = Window.orderBy("release_year")
    return yearly_counts.select(
        "release_year",
        "new_terms",
        F.sum("new_terms").over(cumulative_window).alias("known_terms"),
        F.sum("occurrences").over(cumulative_window).alias("occurrences_so_far"),
    )


def stop_word_candidates(
    books: DataFrame, tokenizer: Tokenizer, min_share: float = 0.5, min_books: int = 5
) -> DataFrame:
    """Return terms that appear in at least ``min_share`` of a language's books.

    Languages with fewer than ``min_books`` books are excluded.
    """
    texts = extract_header_fields(books, "language", keep=["text"]).dropna(
        subset="language"
    )
    texts = texts.withColumn("language", lower("language"))
    book_counts = texts.groupBy("language").agg(count("*").alias("books"))
    languages = LookupTable(
        book_counts.filter(col("books") >= min_books), ["language"], uses="books"
    )
    doc_freqs = document_frequency(texts, tokenizer, "language")
    return (
        languages.attach(doc_freqs.withColumnRenamed("doc_freq", "book_count"))
        .withColumn("book_share", col("book_count") / col("books"))
        .filter(col("book_share") >= min_share)
        .drop("books")
    )


def estimate_vocabulary_sizes(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return term occurrences and approximate distinct term counts, per language and overall.

    Each task shuffles only one HyperLogLog sketch per language; their union covers the corpus.
    """
    return (
        tokenize_terms(_get_texts_with_language(books), tokenizer, "language")
        .groupBy("language")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg("word", SKETCH_REGISTER_BITS).alias("sketch"),
        )
        .rollup("language")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
        )
        .fillna({"language": SUBTOTAL_LABEL})
    )


def estimate_length_quantiles(
    books: DataFrame,
    tokenizer: Tokenizer,
    percentiles: Sequence[int] = LENGTH_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of terms per book, by language and overall, using mergeable sketches."""
    length = size(tokenizer.terms(col("text"))).cast("bigint")
    lengths = select_without_inlining(
        _get_texts_with_language(books), "language", length=length
    )
    quantiles = percentile_approx(
        "length", [percentile / 100 for percentile in percentiles]
    )
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)), "quantiles"))
    return (
        lengths.filter(col("length") > 0)
        .rollup("language")
        .agg(count("*").alias("book_count"), quantiles.alias("quantiles"))
        .fillna({"language": SUBTOTAL_LABEL})
        .select(
            "language", "book_count", exploded_quantiles.alias("percent", "total_words")
        )
        .select("language", "percent", "book_count", "total_words")
    )

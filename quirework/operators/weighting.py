"""Compute TF-IDF weights from book texts.

Texts are read once and never shuffled. Each book is reduced within its own row to a much smaller
bag of words, and both the vocabulary and the weights are derived from the materialized bags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    log,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from quirework.functions.numbers import quantize_score
from quirework.functions.text import Tokenizer, normalized, without_stop_words
from quirework.operators.catalogue import extract_header_fields
from quirework.operators.joins import LookupTable
from quirework.operators.projection import select_without_inlining
from quirework.operators.ranking import top_n, top_n_per_group
from quirework.scratch import materialize

TERMS_PER_VECTOR = 200
SCORE_DECIMALS = 9
LEADERBOARD_SIZES = {"tf": 10, "idf": 10, "tfidf": 20}
BOOK_KEY = ("file_name",)


def strip_boilerplate(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Extract the text between the tokenizer's start and end markers as ``clean_text``."""
    return books.select("file_name", tokenizer.body(col("text")).alias("clean_text"))


def clean_text(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Normalize each book's body to lowercase letters and spaces, with and without stop words."""
    normalized_body = normalized(tokenizer.body(col("text")))
    return books.select(
        "file_name", normalized_body.alias("normalized_text")
    ).withColumn(
        "stopless_text",
        without_stop_words(col("normalized_text"), tokenizer.stop_words),
    )


def tokenize_terms(
    books: DataFrame, tokenizer: Tokenizer, *keep_cols: str
) -> DataFrame:
    """Return one ``word`` row per term occurrence, along with the book's ``keep_cols``."""
    return books.select(*keep_cols, explode(tokenizer.terms(col("text"))).alias("word"))


def build_term_bags(
    books: DataFrame, tokenizer: Tokenizer, key: Sequence[str] = BOOK_KEY
) -> DataFrame:
    """Return one row per book: its ``length`` in terms, distinct ``words`` and their ``counts``."""
    # Run-length encode the sorted terms: each count is the gap between consecutive run ends.
    terms, ends = col("terms"), col("ends")
    run_ends = F.filter(
        sequence(lit(0), size(terms)),
        lambda end: (end > 0) & ~get(terms, end - 1).eqNullSafe(get(terms, end)),
    )
    counts = transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))
    sorted_terms = books.select(
        *key, sort_array(tokenizer.terms(col("text"))).alias("terms")
    )
    return select_without_inlining(
        sorted_terms.withColumn("ends", run_ends),
        *key,
        length=size(terms),
        words=transform(ends, lambda end: terms[end - 1]),
        counts=counts,
    )


def explode_term_bags(bags: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode each bag into one row per ``word``, with ``key``, ``word_freq`` and ``tf``."""
    entries = inline(arrays_zip("words", "counts")).alias("word", "count")
    return bags.select(*key, "length", entries).select(
        *key,
        "word",
        col("count").cast("bigint").alias("word_freq"),
        (col("count") / col("length")).alias("tf"),
    )


def term_counts(
    books: DataFrame, tokenizer: Tokenizer, key: Sequence[str] = BOOK_KEY
) -> DataFrame:
    """Compute raw (``word_freq``) and relative (``tf``) term frequency per book, with no shuffle."""
    return explode_term_bags(build_term_bags(books, tokenizer, key), key)


def book_lengths(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count total, distinct and single-use terms for each book with at least one term."""
    metrics = {
        "total_words": col("length"),
        "distinct_words": size("counts"),
        "single_use_words": size(F.filter("counts", lambda count: count == 1)),
    }
    return (
        build_term_bags(books, tokenizer)
        .filter(col("length") > 0)
        .select(
            "file_name",
            *[value.cast("bigint").alias(name) for name, value in metrics.items()],
        )
    )


def corpus_size(books: DataFrame) -> DataFrame:
    """Count all books, including those without text."""
    return books.agg(F.count("*").alias("total_books"))


def _holders(df: DataFrame, words: Column | str, *group_cols: str) -> DataFrame:
    doc_terms = df.select(*group_cols, explode(words).alias("word"))
    return doc_terms.groupBy(*group_cols, "word").agg(F.count("*").alias("doc_freq"))


def document_frequency(
    books: DataFrame, tokenizer: Tokenizer, *group_cols: str
) -> DataFrame:
    """Count the books containing each ``word`` as ``doc_freq``, grouped by ``group_cols``."""
    return _holders(books, array_distinct(tokenizer.terms(col("text"))), *group_cols)


def smoothed_idf(num_docs: Column, doc_freq: Column) -> Column:
    """Compute IDF as if one extra document contained every term. The result is never below 1."""
    return log((num_docs + 1) / (doc_freq + 1)) + 1


def term_idf(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for every term."""
    idf = smoothed_idf(corpus_size(books).scalar(), col("doc_freq"))
    return document_frequency(books, tokenizer).withColumn("idf", idf)


class TfIdf:
    """A TF-IDF model that derives weights from term bags and a vocabulary materialized once."""

    def __init__(self, books: DataFrame, tokenizer: Tokenizer) -> None:
        self._set_up(
            materialize(build_term_bags(books, tokenizer), "bags"), tokenizer, None
        )

    @classmethod
    def from_bags(
        cls, bags: DataFrame, tokenizer: Tokenizer, vocabulary: DataFrame | None = None
    ) -> TfIdf:
        """Build a model from stored ``build_term_bags`` output and an optional ``vocabulary``."""
        model = cls.__new__(cls)
        model._set_up(bags, tokenizer, vocabulary)
        return model

    def _set_up(
        self, bags: DataFrame, tokenizer: Tokenizer, vocabulary: DataFrame | None
    ) -> None:
        self.tokenizer = tokenizer
        self.bags = bags
        if vocabulary is None:
            vocabulary = _holders(bags, "words").withColumn(
                "idf", self._idf(col("doc_freq"))
            )
        self._lookup = LookupTable(vocabulary, ["word"], uses="doc_freq").prepared()

    def _idf(self, doc_freq: Column) -> Column:
        return smoothed_idf(corpus_size(self.bags).scalar(), doc_freq)

    @property
    def vocabulary(self) -> DataFrame:
        """Every term's ``doc_freq`` and ``idf``."""
        return self._lookup.table

    def weights(self) -> DataFrame:
        """Return the ``term_counts`` rows with ``doc_freq``, ``idf`` and ``tfidf`` added."""
        return _with_tfidf(
            self._lookup.attach_to_stored(explode_term_bags(self.bags, BOOK_KEY))
        )

    def weights_by_book(self) -> DataFrame:
        """Return ``weights`` with partitioning suited to per-book ranking or aggregation."""
        return _with_tfidf(_join_vocabulary(self.bags, BOOK_KEY, self._lookup))

    def top_terms(self, n: int = TERMS_PER_VECTOR) -> DataFrame:
        """Return each book's top ``n`` terms by TF-IDF as rows, with their rank in ``place``."""
        return select_top_terms(self.weights_by_book(), BOOK_KEY, n)

    def vectors(self, n: int = TERMS_PER_VECTOR) -> DataFrame:
        """Return each book's top ``n`` terms by TF-IDF as a sparse vector."""
        # A shuffle join spreads a book across partitions, so take the top n before shuffling again.
        weights = (
            self.weights_by_book() if self._lookup.fits_broadcast else self.top_terms(n)
        )
        return build_sparse_vectors(weights, BOOK_KEY, n)

    def vectors_of(self, documents: DataFrame, key: Sequence[str]) -> DataFrame:
        """Vectorize texts outside the corpus. Out-of-vocabulary terms get a ``doc_freq`` of 0."""
        bags = materialize(build_term_bags(documents, self.tokenizer, key), "bags")
        joined = _join_vocabulary(bags, key, self._lookup, "left")
        with_defaults = joined.withColumns(
            {
                "doc_freq": zeroifnull("doc_freq"),
                "idf": coalesce("idf", self._idf(lit(0))),
            }
        )
        return build_sparse_vectors(_with_tfidf(with_defaults), key)


def _join_vocabulary(
    bags: DataFrame, key: Sequence[str], vocabulary: LookupTable, how: str = "inner"
) -> DataFrame:
    """Explode materialized bags and join them to the vocabulary for per-``key`` processing."""
    if vocabulary.fits_broadcast:
        # A broadcast join preserves partitioning, so repartition while each book is still one row.
        bags = bags.repartition(key[0])
    return vocabulary.attach_to_stored(explode_term_bags(bags, key), how)


def _with_tfidf(counts_with_idf: DataFrame) -> DataFrame:
    return counts_with_idf.withColumn("tfidf", col("tf") * col("idf"))


def select_top_terms(weights: DataFrame, key: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``tfidf`` per ``key``, breaking ties by ascending word."""
    return top_n_per_group(weights, key, n, [desc("tfidf"), "word"])


def build_sparse_vectors(
    weights: DataFrame, key: Sequence[str], n: int | None = TERMS_PER_VECTOR
) -> DataFrame:
    """Collect the same terms as ``select_top_terms`` into one row per ``key``, with an L2 ``norm``.

    ``terms``, ``weights`` and ``doc_freqs`` are parallel arrays sorted by descending weight. All
    rows for a key are collected before truncation, which takes no more memory than a row holding
    a book's text. Pass larger documents through ``select_top_terms`` first. ``n=None`` disables
    truncation.
    """
    entry = struct((-col("tfidf")).alias("negated"), "word", "doc_freq")
    sorted_entries = sort_array(collect_list(entry))
    top_entries = sorted_entries if n is None else F.slice(sorted_entries, 1, n)
    # Summing in sorted order gives identical documents bit-identical norms.
    squared_norm = aggregate("kept.negated", lit(0.0), lambda acc, x: acc + x * x)
    return (
        weights.groupBy(*key)
        .agg(top_entries.alias("kept"))
        .select(
            *key,
            col("kept.word").alias("terms"),
            transform("kept.negated", lambda negated: -negated).alias("weights"),
            col("kept.doc_freq").alias("doc_freqs"),
            sqrt(squared_norm).alias("norm"),
        )
    )


def book_vectors(vectors: DataFrame) -> DataFrame:
    """Format each book's sparse vector as a ``tfidf_vector`` of (tfidf, word) and its ``norm``."""
    entries = arrays_zip("weights", "terms").cast(
        "array<struct<tfidf: double, word: string>>"
    )
    return vectors.select("file_name", entries.alias("tfidf_vector"), "norm")


def from_book_vectors(stored_vectors: DataFrame, n: int | None = None) -> DataFrame:
    """Rebuild sparse vectors from stored ``book_vectors`` output without reading any text.

    Searches use ``doc_freqs`` only to distinguish rare terms from common ones, so here they count
    the vectors containing each term. ``n`` truncates the vectors further.
    """
    vocabulary = LookupTable(
        _holders(stored_vectors, "tfidf_vector.word"), ["word"], uses="doc_freq"
    )
    entries = stored_vectors.select("file_name", inline("tfidf_vector"))
    return build_sparse_vectors(vocabulary.attach_to_stored(entries), BOOK_KEY, n)


def get_book_vector(top_terms: DataFrame, file_name: str) -> DataFrame:
    """Return one book's top terms. Predicate pushdown avoids computing weights for other books."""
    book_terms = top_terms.filter(col("file_name") == file_name)
    return book_terms.select("file_name", "place", "word", "tfidf")


def build_weight_leaderboard(
    df: DataFrame, metric: str, n: int | None = None
) -> DataFrame:
    """Return the top rows by ``"tf"``, ``"idf"`` or ``"tfidf"``, with their rank in ``place``."""
    key_cols = [name for name in ("file_name", "word") if name in df.columns]
    quantized = df.select(
        *key_cols, metric, quantize_score(metric, SCORE_DECIMALS).alias("steps")
    )
    top_rows = top_n(
        quantized, n or LEADERBOARD_SIZES[metric], [desc("steps"), *key_cols]
    )
    return top_rows.select("place", *key_cols, metric)


def weight_leaders(model: TfIdf) -> DataFrame:
    """Union all three leaderboards. IDF rows are corpus-wide, so their ``file_name`` is null."""
    # Each task keeps only a running top N, which avoids sorting each book's terms.
    counts = explode_term_bags(model.bags, BOOK_KEY)
    sources = {"tf": counts, "idf": model.vocabulary, "tfidf": model.weights()}
    top_tf, top_idf, top_tfidf = (
        build_weight_leaderboard(df, metric)
        .withColumnRenamed(metric, "score")
        .select(lit(metric).alias("board"), "*")
        for metric, df in sources.items()
    )
    return top_tf.unionByName(top_idf, allowMissingColumns=True).unionByName(top_tfidf)


def extract_keywords_by_group(
    documents: DataFrame, tokenizer: Tokenizer, key: str, group_col: str, n: int = 10
) -> DataFrame:
    """Return each document's top ``n`` terms by TF-IDF.

    Each value of ``group_col``, including null, is treated as a separate corpus.
    """
    # Null join keys never match, so encode the group as a non-null string.
    corpus_key = coalesce(concat(lit("="), col(group_col).cast("string")), lit(""))
    key_cols = [key, group_col, "corpus"]
    keyed_docs = documents.withColumn("corpus", corpus_key)
    bags = materialize(build_term_bags(keyed_docs, tokenizer, key_cols), "bags")
    sizes = LookupTable(
        bags.groupBy("corpus").agg(F.count("*").alias("size")), ["corpus"], uses="size"
    )
    vocabulary = sizes.attach(_holders(bags, "words", "corpus")).select(
        "corpus",
        "word",
        "doc_freq",
        smoothed_idf(col("size"), col("doc_freq")).alias("idf"),
    )
    lookup = LookupTable(vocabulary, ["corpus", "word"], uses="doc_freq")
    weights = _with_tfidf(_join_vocabulary(bags, key_cols, lookup))
    return select_top_terms(weights, [key], n).select(
        key, "place", group_col, "word", "tfidf"
    )


def author_top_terms(books: DataFrame, tokenizer: Tokenizer, n: int) -> DataFrame:
    """Return each author's top ``n`` terms by TF-IDF, treating their books as one document.

    A prolific author's terms stay distributed across tasks until only ``n`` remain. Document
    length scales all of an author's weights equally, so it is applied after the top-N selection.
    """
    texts = extract_header_fields(books, "author", keep=["text"]).dropna(
        subset="author"
    )
    # An author with no terms keeps a row with a null word, so they still count as a document.
    word = explode_outer(tokenizer.terms(col("text")))
    term_counts = materialize(
        texts.select("author", word.alias("word"))
        .groupBy("author", "word")
        .agg(F.count("word").alias("occurrences")),
        "author-terms",
    )
    lengths = term_counts.groupBy("author").agg(F.sum("occurrences").alias("length"))
    non_null_terms = term_counts.dropna(subset="word")
    vocabulary = (
        non_null_terms.groupBy("word")
        .agg(F.count("*").alias("doc_freq"))
        .withColumn("idf", smoothed_idf(corpus_size(lengths).scalar(), col("doc_freq")))
    )
    unscaled = LookupTable(vocabulary, ["word"], uses="doc_freq").attach_to_stored(
        non_null_terms
    )
    unscaled = unscaled.withColumn("tfidf", col("occurrences") * col("idf"))
    return (
        select_top_terms(unscaled, ["author"], n)
        .join(lengths, "author")
        .withColumn("tfidf", col("occurrences") / col("length") * col("idf"))
    )

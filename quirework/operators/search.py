"""Term search over a corpus: inverted index, ranked search and concordance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    zeroifnull,
)

from quirework.functions.numbers import quantize_score
from quirework.functions.text import Tokenizer, extract_alpha_tokens
from quirework.operators.joins import LookupTable, skew_aware_join
from quirework.operators.projection import select_without_inlining
from quirework.operators.ranking import top_n_per_group
from quirework.operators.weighting import (
    SCORE_DECIMALS,
    explode_term_bags,
    corpus_size,
    smoothed_idf,
    build_term_bags,
    term_counts,
)
from quirework.scratch import materialize

POSTINGS_PER_BLOCK = 1_000
TOKENS_PER_PASSAGE = 64


def _build_sharded_postings(books: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Range-partition books by file name and build a sorted posting list per term and shard."""
    term_bags = materialize(build_term_bags(books, tokenizer), "bags")
    sharded_bags = term_bags.repartitionByRange("file_name").withColumn(
        "shard", spark_partition_id()
    )
    return (
        explode_term_bags(sharded_bags, ["file_name", "shard"])
        .groupBy("word", "shard")
        .agg(
            count("*").alias("length"),
            sort_array(collect_list(struct("file_name", "word_freq"))).alias("run"),
        )
    )


def inverted_index(
    books: DataFrame, tokenizer: Tokenizer, block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Build posting lists in numbered blocks of ``block_size``, sorted by word and file name.

    No task has to hold a term's full posting list. For a term that spans several blocks, each
    shard's start offset, and hence its block boundaries, comes from the lengths of earlier shards.
    """
    sharded_postings = materialize(
        _build_sharded_postings(books, tokenizer), "posting-runs"
    )
    term_window = Window.partitionBy("word")
    shard_offsets = sharded_postings.select(
        "word",
        "shard",
        (F.sum("length").over(term_window.orderBy("shard")) - col("length")).alias(
            "start"
        ),
        F.sum("length").over(term_window).alias("doc_freq"),
    )
    multi_block_terms = LookupTable(
        shard_offsets.filter(col("doc_freq") > block_size), ["word", "shard"]
    )

    start_offset = zeroifnull("start")
    last_offset = start_offset + col("length") - 1

    def slice_block(block_no: Column) -> Column:
        slice_offset = greatest(block_no * block_size - start_offset, lit(0))
        slice_length = (block_no + 1) * block_size - start_offset - slice_offset
        postings = F.slice(
            "run", slice_offset.cast("int") + 1, slice_length.cast("int")
        )
        return struct(block_no.cast("int").alias("block_no"), postings.alias("piece"))

    block_numbers = sequence(
        floor(start_offset / block_size), floor(last_offset / block_size)
    )
    sorted_slices = sort_array(collect_list(struct("shard", "piece")))["piece"]
    return (
        multi_block_terms.attach(sharded_postings, "left")
        .select(
            "word", "shard", "doc_freq", inline(transform(block_numbers, slice_block))
        )
        .repartitionByRange("word", "block_no")
        .groupBy("word", "block_no")
        .agg(
            coalesce(F.max("doc_freq"), F.sum(size("piece"))).alias("doc_freq"),
            flatten(sorted_slices).alias("postings"),
        )
        .sortWithinPartitions("word", "block_no")
    )


def _build_keyword_lookup(queries: DataFrame, tokenizer: Tokenizer) -> LookupTable:
    keywords = queries.select(explode(tokenizer.keywords(col("phrase"))).alias("word"))
    return LookupTable(keywords.distinct(), ["word"])


def phrase_search(
    books: DataFrame, queries: DataFrame, tokenizer: Tokenizer, n: int = 10
) -> DataFrame:
    """Return the top ``n`` books for each ``lookup_id`` by summed TF-IDF of its keywords.

    Queries with the same keywords are evaluated once. The long posting list of a query's most
    frequent keyword is never joined in full: a book with no other keyword can rank only if it is
    in that keyword's top ``n``, and for all other books the weight is looked up by file name.
    """
    keyword_set = sort_array(array_distinct(tokenizer.keywords(col("phrase"))))
    parsed_queries = select_without_inlining(
        queries, "lookup_id", search=array_join(keyword_set, " ")
    )
    parsed_queries = parsed_queries.filter(col("search") != "").distinct()

    keyword_counts = _build_keyword_lookup(queries, tokenizer).attach_to_costly(
        term_counts(books, tokenizer)
    )
    postings = materialize(keyword_counts.select("word", "file_name", "tf"), "postings")
    idf_lookup = LookupTable(
        postings.groupBy("word")
        .agg(count("*").alias("doc_freq"))
        .withColumn("idf", smoothed_idf(corpus_size(books).scalar(), col("doc_freq"))),
        ["word"],
    )
    weights = idf_lookup.attach(postings).select(
        "word", "file_name", (col("tf") * col("idf")).alias("tfidf")
    )

    distinct_queries = parsed_queries.select("search").distinct()
    most_frequent_word = max_by("word", struct("doc_freq", "word")).over(
        Window.partitionBy("search")
    )
    keywords = materialize(
        idf_lookup.attach(
            distinct_queries.withColumn("word", explode(split("search", " ")))
        ).select("search", "word", most_frequent_word.alias("commonest")),
        "keywords",
    )
    scored_candidates = _score_candidates(keywords, weights, n)
    top_matches = top_n_per_group(
        scored_candidates, ["search"], n, _order_by_score("score")
    )
    results = LookupTable(top_matches, ["search"]).attach(parsed_queries)
    return results.select("lookup_id", "place", "file_name", "score", "matched_terms")


def _order_by_score(score_col: str) -> list[Column | str]:
    return [quantize_score(score_col, SCORE_DECIMALS).desc(), "file_name"]


def _score_candidates(keywords: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    """Compute the full score of every book that could rank in a query's top ``n``."""
    is_most_frequent = col("word") == col("commonest")
    # These rows only mark a book as a candidate; its weight is joined below, as for all the others.
    top_postings = top_n_per_group(
        weights, ["word"], n, _order_by_score("tfidf")
    ).select("word", "file_name", lit(True).alias("is_commonest"))
    all_postings = weights.withColumn("is_commonest", lit(False))
    candidates = (
        skew_aware_join(
            keywords.withColumn("is_commonest", is_most_frequent),
            all_postings.unionByName(top_postings, allowMissingColumns=True),
            ["word", "is_commonest"],
        )
        .groupBy("search", col("commonest").alias("word"), "file_name")
        .agg(F.sum("tfidf").alias("rarer_score"), count("tfidf").alias("rarer_terms"))
    )
    matched_term_count = col("rarer_terms") + isnotnull("tfidf").cast("int")
    return candidates.join(weights, ["word", "file_name"], "left").select(
        "search",
        "file_name",
        (zeroifnull("rarer_score") + zeroifnull("tfidf")).alias("score"),
        matched_term_count.cast("int").alias("matched_terms"),
    )


def build_concordance(
    books: DataFrame, queries: DataFrame, tokenizer: Tokenizer, width: int = 5
) -> DataFrame:
    """Return every occurrence of a query term with up to ``width`` context tokens on each side.

    Books are first split into short passages that overlap by ``width`` tokens, so each token row
    in the join includes only its passage rather than the whole book.
    """
    padding = array_repeat(lit(None).cast("string"), width)
    tokens = extract_alpha_tokens(tokenizer.body(col("text")))
    padded_books = select_without_inlining(
        books, "file_name", tokens=concat(padding, tokens, padding)
    )

    def slice_passage(start: Column) -> Column:
        passage_tokens = F.slice("tokens", start, TOKENS_PER_PASSAGE + 2 * width)
        return struct(start.alias("start"), passage_tokens.alias("passage"))

    passage_starts = sequence(lit(1), size("tokens") + 1, lit(TOKENS_PER_PASSAGE))
    core_tokens = posexplode(F.slice("passage", width + 1, TOKENS_PER_PASSAGE))
    occurrences = padded_books.select(
        "file_name", inline(transform(passage_starts, slice_passage))
    ).select("*", core_tokens.alias("offset", "word"))

    def extract_context(start: Column) -> Column:
        return concat_ws(" ", F.slice("passage", start, width))

    return (
        _build_keyword_lookup(queries, tokenizer)
        .attach_to_costly(occurrences)
        .select(
            "file_name",
            (col("start") + col("offset")).cast("bigint").alias("token_no"),
            "word",
            extract_context(col("offset") + 1).alias("left_context"),
            extract_context(col("offset") + width + 2).alias("right_context"),
        )
    )

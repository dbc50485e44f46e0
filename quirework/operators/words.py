"""Word counts over lines of text.

``lines`` has a ``line`` column; some operators also need its ``file_name`` and ``byte_offset``.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    octet_length,
    replace,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from quirework.functions.text import build_bigrams, has_words, is_in_set, words
from quirework.operators.ranking import with_running_totals, top_n_per_group
from quirework.scratch import materialize

# A segment groups the lines that start within the same 2 ** 16-byte range of a file. A stretch
# groups 2 ** 20 consecutive segments.
SEGMENT_BITS = 16
STRETCH_BITS = 20

# Bigrams use far more memory than the source text, so the partition count is based on text length.
CHARACTERS_PER_TASK = 4_000_000

SKETCH_MERGE_TASKS = 256


def tokenize_words(lines: DataFrame, *keep: str) -> DataFrame:
    """Explode lines into one ``word`` row per occurrence, retaining the ``keep`` columns."""
    return lines.select(*keep, explode(words(col("line"))).alias("word"))


def content_words(
    lines: DataFrame, stop_words: Collection[str], *keep: str
) -> DataFrame:
    """Tokenize with ``tokenize_words``, then lowercase the words and remove stop words."""
    lowercased = tokenize_words(lines, *keep).withColumn("word", lower("word"))
    return lowercased.filter(~is_in_set(col("word"), stop_words))


def word_count(lines: DataFrame, *within: str) -> DataFrame:
    """Return the ``count`` of each case-sensitive ``word``, grouped by the ``within`` columns.

    A line may also hold a whole document. Raw space-delimited tokens are pre-aggregated, so the
    cleanup regexes run once per distinct token instead of once per occurrence.
    """
    raw_tokens = split(replace("line", lit("\n"), lit(" ")), " ")
    exploded = lines.select(*within, explode(raw_tokens).alias("line"))
    partial_counts = tokenize_words(
        exploded.groupBy(*within, "line").count(), *within, "count"
    )
    return partial_counts.groupBy(*within, "word").agg(F.sum("count").alias("count"))


def fold_case(counts: DataFrame) -> DataFrame:
    """Sum counts case-insensitively, with the number of ``spellings`` and the most frequent one."""
    most_frequent = F.min(struct((-col("count")).alias("rarity"), "spelling"))
    return (
        counts.withColumnRenamed("word", "spelling")
        .groupBy(lower("spelling").alias("word"))
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("spellings"),
            most_frequent["spelling"].alias("top_spelling"),
        )
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Return each word's frequency rank (``place``) and the cumulative share of occurrences."""
    counts = materialize(counts, "word-counts")
    total = counts.agg(F.sum("count")).scalar()
    ranked = with_running_totals(
        counts, [desc("count"), "word"], place=lit(1), covered=col("count")
    )
    return ranked.select(
        "word", "count", "place", (col("covered") / total).alias("cumulative_share")
    )


def top_words_per_file(
    lines: DataFrame, stop_words: Collection[str], n: int = 10
) -> DataFrame:
    """Return each file's top ``n`` content words and their ``share`` of its content words."""
    counts = (
        content_words(lines, stop_words, "file_name")
        .groupBy("file_name", "word")
        .count()
    )
    totals = counts.groupBy("file_name").agg(F.sum("count").alias("total"))
    top_words = top_n_per_group(counts, ["file_name"], n, [desc("count"), "word"])
    share = col("count") / col("total")
    return top_words.join(totals, "file_name").select(
        "file_name", "place", "word", "count", share.alias("share")
    )


def word_pairs(lines: DataFrame) -> DataFrame:
    """Count occurrences and distinct files per bigram, including bigrams that span lines.

    Lines are sorted by byte offset within each segment, so files can be of any size. The few
    bigrams that cross a segment boundary come from each segment's first and last line. Bigrams are
    pre-aggregated by segment, so even the most frequent one shuffles as one row per segment.
    """
    total_bytes = lines.agg(F.sum(octet_length("line"))).first()[0] or 0
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / CHARACTERS_PER_TASK))
    segmented = (
        lines.filter(has_words(col("line")))
        .withColumn("segment", shiftright("byte_offset", SEGMENT_BITS))
        .select("file_name", "segment", "byte_offset", "line")
        .repartition(num_partitions, "file_name", "segment")
    )
    sorted_lines = sort_array(collect_list(struct("byte_offset", "line")))["line"]
    segment_words = segmented.groupBy("file_name", "segment").agg(
        words(array_join(sorted_lines, " ")).alias("words")
    )
    bigrams = segment_words.select(
        "file_name", "segment", inline(build_bigrams(col("words")))
    )
    segment_counts = bigrams.groupBy(bigrams.columns).count().drop("segment")
    boundary_counts = _get_segment_boundary_bigrams(segmented).withColumn(
        "count", lit(1)
    )
    return (
        segment_counts.unionByName(boundary_counts)
        .repartition(num_partitions, "first_word", "second_word")
        .groupBy("first_word", "second_word")
        .agg(
            F.sum("count").alias("count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def _get_segment_boundary_bigrams(segmented: DataFrame) -> DataFrame:
    """Pair the last word of each segment with the first word of the next.

    Segments are ordered within their stretch and stretches within their file, so that no window
    partition has to hold all segments of a very large file.
    """

    def get_boundary_lines(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
        return df.groupBy("file_name", group_col).agg(
            min_by("opening", order_col).alias("opening"),
            max_by("closing", order_col).alias("closing"),
        )

    def pair_adjacent(df: DataFrame, order_col: str, *partition_cols: str) -> DataFrame:
        window_spec = Window.partitionBy("file_name", *partition_cols).orderBy(
            order_col
        )
        return df.select(
            "file_name",
            element_at(words(lag("closing").over(window_spec)), -1).alias("first_word"),
            element_at(words(col("opening")), 1).alias("second_word"),
        ).dropna(subset="first_word")

    lines = segmented.withColumns({"opening": col("line"), "closing": col("line")})
    segments = get_boundary_lines(lines, "segment", "byte_offset").withColumn(
        "stretch", shiftright("segment", STRETCH_BITS)
    )
    stretches = get_boundary_lines(segments, "stretch", "segment")
    return pair_adjacent(segments, "segment", "stretch").unionByName(
        pair_adjacent(stretches, "stretch")
    )


def estimate_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words with at least ``min_share`` of all occurrences using a frequent-items sketch.

    Every such word is returned, and none below half of that share. The fixed-size sketch tracks
    16 times as many words as could qualify, which bounds the error of ``estimated_count`` by
    ``min_share / 4`` of the total word count. Sketches are merged in two stages, so that no task
    receives one from every input split.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    merged_sketch = (
        tokenize_words(lines.withColumn("lane", spark_partition_id()), "lane")
        .groupBy(col("lane") % SKETCH_MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("total_words"),
        )
        .groupBy(lit(0).alias("everything"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total_words").alias("total_words"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(
        estimates.alias("word", "estimated_count"), "total_words"
    ).filter(col("estimated_count") >= 0.75 * min_share * col("total_words"))

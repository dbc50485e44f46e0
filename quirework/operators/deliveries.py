"""Change data capture (CDC) for a corpus: new, corrected and withdrawn books.

A delivery either deletes (``withdrawn``) or upserts the book keyed by ``file_name``. Deliveries
are applied in ``(changed_at, delivery_id)`` order, regardless of late or duplicate arrivals. Books
from the initial corpus have nulls in both columns, so they sort before every delivery.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, timestamp_micros, unix_micros

from quirework.operators.ranking import with_running_totals, top_n_per_group
from quirework.scratch import materialize

VERSION_COLUMNS = ("changed_at", "delivery_id")
EVENT_SCHEMA = (
    "file_name string, delivery_id bigint, changed_at timestamp, withdrawn boolean"
)


def to_initial_deliveries(books: DataFrame) -> DataFrame:
    """Convert books from the initial corpus to the delivery schema."""
    return books.withColumns(
        {
            "delivery_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "withdrawn": lit(False),
        }
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ``file_name``."""
    newest_first = [desc(column) for column in VERSION_COLUMNS]
    return top_n_per_group(deliveries, ["file_name"], 1, newest_first).drop("place")


def filter_newer_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each book's latest delivery if it is newer than the ``stored`` version or none exists."""
    stored_versions = stored.select(
        "file_name", struct(*VERSION_COLUMNS).alias("known")
    )
    joined = get_latest_deliveries(deliveries).join(
        stored_versions, "file_name", "left"
    )
    is_newer = col("known").isNull() | (struct(*VERSION_COLUMNS) > col("known"))
    return joined.filter(is_newer).drop("known")


def apply_deliveries(books: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply upserts and deletes from ``deliveries``, which must have every column of ``books``."""
    latest = get_latest_deliveries(deliveries)
    unchanged = books.join(latest, "file_name", "anti")
    return unchanged.unionByName(latest.filter(~col("withdrawn")).select(books.columns))


def split_by_arrival_time(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` consecutive, equal-length ``received_at`` intervals."""
    received_micros = unix_micros("received_at")
    min_micros, max_micros = deliveries.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return []
    boundary_micros = [
        min_micros + (max_micros + 1 - min_micros) * i // num_batches
        for i in range(num_batches + 1)
    ]
    boundaries = [timestamp_micros(lit(micros)) for micros in boundary_micros]
    return [
        deliveries.filter((col("received_at") >= start) & (col("received_at") < end))
        for start, end in pairwise(boundaries)
    ]


def build_version_history(events: DataFrame) -> DataFrame:
    """Add per-book ``event_no``, ``version_no`` and ``valid_to`` columns to distinct events.

    A withdrawal closes the previous version without creating a new one. Events may be heavily
    skewed towards one book, so they are numbered in chunks and a self-join finds the next event.
    """
    numbered = with_running_totals(
        events,
        VERSION_COLUMNS,
        ["file_name"],
        event_no=lit(1),
        version_no=(~col("withdrawn")).cast("int"),
    )
    numbered = materialize(numbered, "events")
    end_times = numbered.select(
        "file_name",
        (col("event_no") - 1).alias("event_no"),
        col("changed_at").alias("valid_to"),
    )
    return numbered.join(end_times, ["file_name", "event_no"], "left")

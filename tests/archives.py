"""Builders for small test archives. All books, names and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quirework.functions.text import END_MARKER, ENGLISH_STOP_WORDS, START_MARKER
from quirework.sources.archive import SCHEMAS

BOM = "\N{BYTE ORDER MARK}"
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnpr", "aeiou", ("ld", "rn", "st", "ck"))
]


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.table(
        [[row[i] for row in rows] for i in range(len(fields))], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a flat DDL string or an archive table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def read_rows(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write each table missing from ``folder``, leaving it empty if no rows are given."""
    for table in SCHEMAS:
        if not (path := folder / f"{table}.parquet").exists():
            write_rows(path, table, tables.get(table, []))
    return str(folder)


def book(body: str, **fields: object) -> str:
    """A well-formed file; ``Release_Date=1999`` becomes the line ``Release Date: 1999``."""
    header = "".join(
        f"{label.replace('_', ' ')}: {value}\n" for label, value in fields.items()
    )
    return f"{header}{START_MARKER} EBOOK ***\n{body}\n{END_MARKER} EBOOK ***\nClosing notice.\n"


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with a Zipf-like word distribution."""
    weights = [1 / (rank + 3) for rank in range(len(VOCABULARY))]
    return " ".join(rng.choices(VOCABULARY, weights, k=num_words))


def _make_edge_case_books(rng: random.Random) -> list[tuple]:
    authors = [
        "Ann Oak",
        "Oak, Ann",
        "ANN OAK\t",
        "Zoé Elm",
        "Zoé Elm",
        "𝔄 Yew",
        "Ａ Yew",
    ]
    authors += ["Various", *[f"Writer {word}" for word in VOCABULARY[:25]]]
    years = [
        1990,
        1991,
        1991,
        1991,
        1993,
        1993,
        1993,
        1996,
        2001,
        2012,
        "0000",
        2915,
        "undated",
    ]
    languages = ["English"] * 5 + ["english", "Français", "Old English", "Dutch"]
    texts = [
        book(
            generate_text(rng, rng.randint(5, 90)),
            Title=f"Volume {i % 9}",
            Author=authors[i % len(authors)],
            Release_Date=rng.choice(years),
            Language=rng.choice(languages),
            Charset=rng.choice(["UTF-8", "ascii"]),
        )
        for i in range(44)
    ]
    many_terms = " ".join(a + b for a, b in product(VOCABULARY[:23], repeat=2))
    texts[10] = book(
        f"{generate_text(rng, 300)} {many_terms}", Author="Ann Oak", Release_Date=1989
    )
    rare_words = VOCABULARY[100:]
    texts += [
        book(" ".join(rare_words[start : start + 12])) for start in range(0, 40, 4)
    ]
    texts += [
        None,
        "",
        "1 22 333",
        "The of AND to",
        book(""),
        book(many_terms),
        BOM
        + book("Don't İstanbul naïve\x0bred\x0cfox \N{KELVIN SIGN}elvin").replace(
            "\n", "\r\n"
        ),
        "𝔄𝔄𝔄 Subtitle: Notes\nTitle: Real\nAuthors :\n\n Bo Ash \nRelease Date : 1992 [#7]",
        "Title: bare\rreturn\nRelease Date: [EBook #12345]\nAuthor: \t\nLanguage:\n",
        f"{END_MARKER}\nbald barn\n{START_MARKER}\nbast Title: late\n{START_MARKER}\nback",
        f"*** START OF THIS PROJECT ***\nbald beld {START_MARKER} without a line end",
        "Title: one\N{LINE SEPARATOR}two\nTitle: one",
    ]
    duplicate_text = book(
        generate_text(rng, 40), Title="Copied", Author="Cy Fir", Release_Date=1994
    )
    texts += [duplicate_text] * 36 + [texts[3]] * 2
    return [(f"{i}.txt", text) for i, text in enumerate(texts)]


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        "?! --",
        "The cat, the CAT.",
        "red\x0bfox\tden\x0cx",
        "a\xa0b café 42",
    ]
    lines = []
    for i in range(150):
        line = (
            rng.choice(edge_cases)
            if i % 3 == 0
            else generate_text(rng, rng.randint(1, 6))
        )
        file_name = "omnibus.txt" if i % 2 else f"{i % 7}.txt"
        offset = (i - 20) * rng.choice([7, 2**19, 2**39])
        lines.append((file_name, offset, line, timestamp_at(rng.uniform(0, 90))))
    return [
        *lines,
        ("silent.txt", 0, None, timestamp_at(0)),
        ("single.txt", 0, "alone", timestamp_at(24)),
    ]


def _make_edge_case_deliveries(rng: random.Random) -> list[tuple]:
    deliveries = []
    for i in range(45):
        file_name = (
            "10.txt" if i % 3 == 0 else f"{rng.choice([1, 2, 3, 4, 500, 501, 502])}.txt"
        )
        changed_hour = rng.choice([0, 5, 5, 23.9, 24, 100, 200])
        is_withdrawn = i % 5 == 1
        fields = {"Author": f"Sender {i % 4}", "Release_Date": 1988 + i % 9}
        text = book(
            f"{generate_text(rng, 30)} novelty",
            Language=rng.choice(["Dutch", "?"]),
            **fields,
        )
        text = None if is_withdrawn or i % 11 == 0 else text
        received_hour = changed_hour + rng.choice([-1, 1, 24, 24.001, 250])
        deliveries.append(
            (
                i,
                file_name,
                timestamp_at(changed_hour),
                timestamp_at(received_hour),
                is_withdrawn,
                text,
            )
        )
    return [
        *deliveries,
        *deliveries[::6],
        (99, "unknown.txt", timestamp_at(1), timestamp_at(2), True, None),
    ]


def make_edge_case_files() -> list[tuple]:
    """Build rows for a landing directory, including corrupt compression and invalid encodings."""
    valid_gzip = gzip.compress(b"Charset: UTF-8\n" + "packed café\n".encode() * 3_000)
    contents = {
        "plain.txt": b"Encoding: ascii\none\n\ntwo\n",
        "a b.txt": b"one\r\ntwo\rthree",
        "b: c.txt": b"colon\n",
        "p+q 100%.txt": b"\n",
        "marked.txt": f"{BOM}Charset: ASCII\n{BOM}again".encode(),
        "only-mark.txt": BOM.encode(),
        "latin.txt": b"Charset: utf-8\n\xe9\xe8 \xed\xa0\x80 \xf0\x9f\x98\nend\xc3",
        "cover.img": bytes(range(256)),
        "not-packed.bz2": b"just text\n",
        "sound.txt.gz": valid_gzip,
        "two-members.txt.gz": gzip.compress(f"{BOM}a\r".encode())
        + gzip.compress(b"\nb\xff"),
        "hollow.txt.gz": gzip.compress(b""),
        "cut.txt.gz": valid_gzip[:-6],
        "bad-sum.txt.gz": valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        "fake.txt.gz": b"not gzip at all",
        "zero.txt.gz": b"",
        "empty.txt": b"",
        "lost.txt": None,
        ".hidden.txt": b"hidden",
        "_draft=1.txt": b"hidden",
        "old/plain.txt": b"nested",
        "year=1/deep.txt": b"nested",
    }
    return [(path, timestamp_at(0), content) for path, content in contents.items()]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build edge-case archive tables, skewed so one key or text makes up a third of the rows."""
    rng = random.Random(7)
    books = _make_edge_case_books(rng)
    file_names = ["10.txt"] * 9 + [
        "3.txt",
        "70.txt",
        "101.txt",
        "54.txt",
        "10.TXT",
        " 3.txt",
    ]
    phrases = ["bald"] * 9 + [
        "BARN, the bald barn!",
        "back bast bald rust",
        "the of",
        "",
        "zzz",
    ]
    lookups = [(name, None) for name in file_names] + [
        (None, phrase) for phrase in phrases
    ]
    lookups = [
        (i, timestamp_at(0), *lookup)
        for i, lookup in enumerate([*lookups, (None, None)])
    ]
    return {
        "ebooks": books,
        "text_lines": _make_edge_case_lines(rng),
        "raw_files": make_edge_case_files(),
        "book_deliveries": _make_edge_case_deliveries(rng),
        "book_lookups": lookups + lookups[::4],
        "stop_words": [(word,) for word in sorted(ENGLISH_STOP_WORDS)],
        "documents": [
            (doc_id, text, [None, "en", "en", "", "fr"][doc_id % 5])
            for doc_id, (_, text) in enumerate(books)
        ],
    }

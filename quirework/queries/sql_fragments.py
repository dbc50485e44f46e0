"""DuckDB expressions and CTEs shared by the queries' SQL statements.

The regex patterns expand Java's shorthand character classes, which DuckDB interprets differently.
"""

from __future__ import annotations

SPACES = r"[ \t\n\x0B\f\r]*"
LINE_BREAK = r"\n\r\x{85}\x{2028}\x{2029}"
TEXT_END = rf"(?:\r\n|[{LINE_BREAK}])?\z"
REST_OF_LINE = rf"{SPACES}([^{LINE_BREAK}]+?)(?:\r?\n|{TEXT_END})"
UP_TO_BRACKET = rf"{SPACES}([^{LINE_BREAK}]+?)(?:\r?\n|\[|{TEXT_END})"


def case_insensitive_pattern(label: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in label)


PATTERNS = {
    "title": f"{case_insensitive_pattern('title')}:{REST_OF_LINE}",
    "author": f"{case_insensitive_pattern('authors')}?{SPACES}:{REST_OF_LINE}",
    "release_date": f"{case_insensitive_pattern('release date')}:{UP_TO_BRACKET}",
    "lenient_date": f"{case_insensitive_pattern('release date')}{SPACES}:{UP_TO_BRACKET}",
    "language": rf"{case_insensitive_pattern('language')}:{SPACES}(\w+)",
    "encoding": rf"(?:{case_insensitive_pattern('charset|encoding')}){SPACES}:{SPACES}([\w-]+)",
}


def field(name: str) -> str:
    return f"nullif(trim(regexp_extract(text, '{PATTERNS[name]}', 1), ' '), '')"


def year_sql(date_field: str) -> str:
    return f"try_cast(regexp_extract({field(date_field)}, '[0-9]{{4}}') AS INTEGER)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    return (
        f"((200 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / 100"
    )


def place(order_by: str, partition_by: str = "") -> str:
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause}ORDER BY {order_by}) AS INTEGER) AS place"


def headers_cte(books_table: str, cte_name: str = "headers") -> str:
    unknown_author_pattern = (
        f"{case_insensitive_pattern('anonymous|unknown|various|n/a|none')}|{SPACES}"
    )
    return f"""{cte_name} AS (
    SELECT *, {field("title")} AS title, {field("release_date")} AS release_date,
           {field("language")} AS language, {field("encoding")} AS encoding,
           {year_sql("release_date")} AS release_year, {year_sql("lenient_date")} AS lenient_year,
           CASE WHEN NOT regexp_full_match({field("author")}, '{unknown_author_pattern}')
                THEN {field("author")} END AS author
    FROM {books_table})"""


def bodies_cte(books_table: str, cte_name: str = "bodies") -> str:
    return rf"""{cte_name} AS (
    SELECT *, CASE WHEN text IS NOT NULL THEN string_split(rest, '*** END OF THE PROJECT')[1] END
              AS body
    FROM (SELECT *, regexp_replace(text, '\A(?s:.*?)\Q*** START OF THE PROJECT\E.*\n', '') AS rest
          FROM {books_table}))"""


def terms_ctes(books_table: str, prefix: str = "") -> str:
    return f"""{bodies_cte(books_table, f"{prefix}bodies")},
{prefix}tokens AS (
    SELECT file_name, unnest(runs) AS word, generate_subscripts(runs, 1) AS token_no
    FROM (SELECT file_name,
                 regexp_extract_all(lower(replace(body, 'İ', 'i ')), '[a-z]+') AS runs
          FROM {prefix}bodies)),
{prefix}terms AS (
    SELECT * FROM {prefix}tokens
    WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)),
{prefix}counts AS (
    SELECT file_name, word, count(*) AS word_freq,
           count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS tf
    FROM {prefix}terms GROUP BY file_name, word)"""


def vectors_of(weights_table: str, cte_name: str = "vectors") -> str:
    return f"""{cte_name} AS (
    SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY file_name)) AS norm
    FROM (SELECT *, {place("tfidf DESC, word", "file_name")} FROM {weights_table})
    WHERE place <= 200)"""


def cosines_cte(left_table: str, right_table: str) -> str:
    return f"""cosines AS (
    SELECT a.file_name AS book, b.file_name AS other_book, count(*)::INTEGER AS shared_terms,
           sum(a.tfidf * b.tfidf) AS dot_product,
           sum(a.tfidf * b.tfidf / (a.norm * b.norm)) AS cosine_similarity
    FROM {left_table} a JOIN {right_table} b USING (word)
    GROUP BY ALL)"""


def network_ctes(headers_table: str, prefix: str = "") -> str:
    return f"""{prefix}authors AS (
    SELECT author, min(lenient_year) AS first_year, max(lenient_year) AS last_year,
           count(*) AS book_count
    FROM {headers_table} WHERE author IS NOT NULL AND lenient_year IS NOT NULL GROUP BY author),
{prefix}edges AS (
    SELECT a.author AS influencer, b.author AS influenced, a.first_year AS influencer_year,
           b.first_year AS influenced_year, b.first_year - a.first_year AS year_gap
    FROM {prefix}authors a JOIN {prefix}authors b ON b.first_year - a.first_year BETWEEN 1 AND 5),
{prefix}degrees AS (
    SELECT *, out_degree + in_degree AS total_degree
    FROM (SELECT author, first_year,
                 (SELECT count(*) FROM {prefix}edges WHERE influencer = author) AS out_degree,
                 (SELECT count(*) FROM {prefix}edges WHERE influenced = author) AS in_degree
          FROM {prefix}authors))"""


HEADERS = headers_cte("ebooks")
TERMS = terms_ctes("ebooks")
NETWORK = f"{HEADERS}, {network_ctes('headers')}"

WORDS = r"""words AS (
    SELECT file_name, byte_offset, loaded_at, unnest(pieces) AS word,
           generate_subscripts(pieces, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(regexp_replace(line, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g'),
                                       '[^ \t\n\f\r]+') AS pieces
          FROM text_lines))"""

CONTENT_WORDS = f"""{WORDS},
content_words AS (
    SELECT * REPLACE (lower(word) AS word) FROM words
    WHERE lower(word) NOT IN (SELECT word FROM stop_words))"""

WEIGHTS = f"""{TERMS},
vocabulary AS (
    SELECT word, count(*) AS doc_freq,
           ln(((SELECT count(*) FROM ebooks) + 1) / (count(*) + 1)) + 1 AS idf
    FROM counts GROUP BY word),
weights AS (SELECT *, tf * idf AS tfidf FROM counts JOIN vocabulary USING (word))"""

VECTORS = f"{WEIGHTS}, {vectors_of('weights')}"
COSINES = f"{VECTORS}, {cosines_cte('vectors', 'vectors')}"
SIMILARITY_SORT_ORDER = "round(cosine_similarity, 6) DESC"

# Combine each author's books into one document, with the author as its file_name.
AUTHOR_VECTORS = f"""{NETWORK}, {TERMS},
pooled AS (
    SELECT author, word, count(*) AS occurrences
    FROM terms JOIN headers USING (file_name) WHERE author IS NOT NULL GROUP BY ALL),
pooled_weights AS (
    SELECT author AS file_name, word, occurrences,
           occurrences / sum(occurrences) OVER (PARTITION BY author)
           * (ln(((SELECT count(DISTINCT author) FROM headers) + 1)
                 / (count(*) OVER (PARTITION BY word) + 1)) + 1) AS tfidf
    FROM pooled),
{vectors_of("pooled_weights")}"""

MERGED_DELIVERIES = """deciding AS (
    SELECT * FROM book_deliveries
    QUALIFY row_number() OVER (PARTITION BY file_name
                               ORDER BY changed_at DESC, delivery_id DESC) = 1),
merged AS (
    SELECT file_name, text, delivery_id, changed_at FROM deciding WHERE NOT withdrawn
    UNION ALL
    SELECT file_name, text, NULL, NULL FROM ebooks ANTI JOIN deciding USING (file_name))"""

"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

_WHITESPACE_PATTERN = r"[ \x09-\x0D]"
_CSV_FIELD_PATTERN = r'("(?:\\"|[^"])*"|[^,]*)'


def build_typed_questions_sql(source: str) -> str:
    """Build SQL that casts the score and derives the date parts and asker from raw questions."""
    return rf"""
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+([.][0-9]+)?')
                    THEN trim(score, ' ')::DOUBLE END AS score),
           CASE WHEN regexp_matches(creation_date, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(creation_date[:19], '%Y-%m-%dT%H:%M:%S') END AS created_at,
           year(created_at)::INT AS year, month(created_at)::INT AS month,
           hour(created_at)::INT AS hour,
           CASE WHEN owner_user_id NOT IN ('', 'NA') THEN owner_user_id END AS asker
    FROM {source}"""


def build_csv_records_sql(lines_table: str, header: str, columns: list[str]) -> str:
    """Build SQL that parses a table of raw CSV lines into records, keeping ``line_id``."""
    record_pattern = (
        "^" + _CSV_FIELD_PATTERN + f"(?:,{_CSV_FIELD_PATTERN})?" * (len(columns) - 1)
    )
    field_exprs = ", ".join(
        rf"""nullif(CASE WHEN f.{name} LIKE '"%"' THEN replace(f.{name}[2:-2], '\"', '"')
                         ELSE f.{name} END, '') AS {name}"""
        for name in columns
    )
    return f"""
    SELECT line_id, {field_exprs}
    FROM (SELECT line_id, regexp_extract(raw_line, '{record_pattern}', {columns}) AS f
          FROM {lines_table} WHERE raw_line <> '{header}' AND trim(raw_line, ' ') <> '')"""


def build_forum_ctes(typed_questions_sql: str) -> str:
    """Build the title, word and tag CTEs on top of a query that returns typed questions."""
    return f"""
WITH RECURSIVE
typed AS ({typed_questions_sql}),
titles AS (
    SELECT *, CASE WHEN title IS NULL OR regexp_full_match(title, '{_WHITESPACE_PATTERN}+') THEN []
                   ELSE regexp_split_to_array(
                       regexp_replace(lower(title), '{_WHITESPACE_PATTERN}+$', ''), '{_WHITESPACE_PATTERN}') END AS tokens
    FROM typed),
words AS (
    SELECT * FROM (SELECT id, year, created_at, unnest(tokens) AS word,
                          generate_subscripts(tokens, 1) AS place FROM titles)
    WHERE word NOT IN (SELECT word FROM stop_words)),
real_words AS (SELECT * FROM words WHERE word <> ''),
tags AS (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL),
tagged AS (SELECT * FROM typed JOIN tags USING (id))"""


FORUM_CTES = build_forum_ctes(build_typed_questions_sql("questions"))

QUESTION_RECORDS_SQL = build_csv_records_sql(
    "question_lines",
    "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title",
    ["id", "owner_user_id", "creation_date", "closed_date", "score", "title"],
)
ACCEPTED_RECORDS_SQL = f"""
    SELECT * FROM ({build_typed_questions_sql(f"({QUESTION_RECORDS_SQL})")})
    WHERE year IS NOT NULL AND score IS NOT NULL"""
TAG_RECORDS_SQL = build_csv_records_sql("tag_lines", "Id,Tag", ["id", "tag"])

LATEST_VERSIONS_SQL = (
    "SELECT DISTINCT ON (id) * FROM question_feed ORDER BY id, exported_at DESC"
)

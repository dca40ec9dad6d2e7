"""Small synthetic forum datasets for tests. Many rows are intentionally malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forumscope.sources.forum import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float32()),
}
QUESTION_HEADER = "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title"

LANGUAGES = ["sql", "java", "c#", "python", "the", "scala"]
EDITORS = ["vim", "emacs", "atom"]
STOP_WORDS = ["the", "how", "to", "don't"]
WORDS = [
    "Java",
    "java",
    "SQL",
    "sql?",
    "C#",
    "python",
    "Vim",
    "emacs",
    "the",
    "How",
    "-",
    "Größe",
]
TAGS = [
    "java",
    "sql",
    "c#",
    "python",
    "vim",
    "android",
    "Java",
    "java ",
    "",
    "null",
    "é",
    "ｚ",
    "🙂",
]

EDGE_CASE_DATES = [
    *(None, "", "NA", "2014-03-09", "2014-03-09 17:05:41", "09/03/2014 17:05"),
    *("2015-02-29T10:00:00Z", "2014-13-01T10:00:00Z", "2014-03-09T25:00:00Z"),
    *(" 2014-03-09T17:05:41Z", "2014-3-9T17:05:41Z", "2014-03-09T17:05Z"),
    *(
        "2016-02-29T23:59:59-08:00",
        "2013-01-01T00:00:00+05:30",
        "2014-09-28T03:00:00.250Z",
    ),
    *("2014-03-09T02:30:00", "2015-12-31T23:59:59 or so"),
]
EDGE_CASE_SCORES = [
    None,
    "",
    "NA",
    "-",
    "1e3",
    "NaN",
    "7.",
    ".5",
    "3 votes",
    "\t4",
    "9\n",
    "٣",
]
EDGE_CASE_SCORES += [" +7 ", "7.0", "-0", "2.5"]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    " \t\n",
    "How to",
    " java",
    "java  ",
    "vim\x0bjava\x0c\rsql",
]
EDGE_CASE_TITLES += ["java\u00a0sql\u3000vim\u0085", "java " * 1200 + "emacs"]

HOT_ID = 7
HOT_OWNER = "77"


def make_skewed_tables(num_questions: int = 300) -> dict[str, list[tuple]]:
    """Build tables where one owner, timestamp, title, ID and vector each cover a third of rows."""
    rng = random.Random(5)
    ids = [*range(1, num_questions), 2**40]
    questions = [(id_, *_make_question_fields(rng)) for id_ in ids]
    questions += [
        (1000 + i, "1", date, "NA", "1", "java vim")
        for i, date in enumerate(EDGE_CASE_DATES)
    ]
    date = "2016-05-05T05:05:05Z"
    questions += [
        (2000 + i, f"9{i}", date, "NA", score, "sql")
        for i, score in enumerate(EDGE_CASE_SCORES)
    ]
    questions += [
        (3000 + i, "2", date, date, "9", title)
        for i, title in enumerate(EDGE_CASE_TITLES)
    ]

    tags = [
        (row[0], tag)
        for row in questions
        for tag in rng.choices(TAGS, k=rng.randrange(5))
    ]
    tags += [(5000, None), (5000, None), (5001, "orphan"), (5001, "java"), (1, None)]
    tags += [(HOT_ID, rng.choice([*TAGS, *"abcdefgh"])) for _ in range(len(tags) // 2)]

    start = datetime(2016, 10, 1)
    feed_ids = [HOT_ID] * 60 + [rng.randrange(250, 330) for _ in range(120)]
    feed = [
        (id_, *_make_question_fields(rng), start + timedelta(microseconds=i))
        for i, id_ in enumerate(feed_ids)
    ]
    feed += feed[::7]
    for rows in (questions, tags, feed):
        rng.shuffle(rows)

    return {
        "questions": questions,
        "question_tags": tags,
        "question_feed": feed,
        "question_lines": _make_line_rows(_make_question_lines(questions)),
        "tag_lines": _make_line_rows(_make_tag_lines(tags)),
        "stop_words": [(word,) for word in STOP_WORDS],
        "tracked_terms": [
            (term, category, position)
            for category, terms in (("language", LANGUAGES), ("editor", EDITORS))
            for position, term in enumerate(terms, start=1)
        ],
        "embeddings": _make_embeddings(rng),
    }


def write_forum(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a forum dataset with two Parquet files per table. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        add_table_file(data_dir, name, rows[::2])
        add_table_file(data_dir, name, rows[1::2])
    return str(data_dir)


def add_table_file(data_dir: Path, table_name: str, rows: list[tuple]) -> Path:
    """Atomically add a Parquet file to a table and return its path."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_feed_row(question_id: int, score: str, second: int) -> tuple:
    """Build a question feed row with only a score, exported at the given second."""
    return (
        question_id,
        None,
        None,
        None,
        score,
        None,
        datetime(2016, 10, 1, second=second),
    )


def _make_question_fields(rng: random.Random) -> tuple:
    def sample_value(hot_value, edge_cases, typical_value):
        return rng.choices(
            [hot_value, rng.choice(edge_cases), typical_value], [3, 1, 5]
        )[0]

    year = rng.choice([2007, 2010, 2011, 2013, 2014, 2015, 2016, 2017])
    created = f"{datetime(year, 1, 1) + timedelta(hours=rng.randrange(8760)):%Y-%m-%dT%H:%M:%SZ}"
    title = rng.choice([" ", " ", " ", "  "]).join(
        rng.choices(WORDS, k=rng.randrange(1, 7))
    )
    return (
        sample_value(HOT_OWNER, [None, "", "NA", " 77"], str(rng.randrange(30))),
        sample_value("2014-06-01T12:00:00Z", EDGE_CASE_DATES, created),
        rng.choice(["NA", "NA", "NA", None, "", created]),
        sample_value("9", EDGE_CASE_SCORES, str(rng.randrange(-4, 10))),
        sample_value("Java in Vim, how?", EDGE_CASE_TITLES[:-1], title),
    )


def _make_question_lines(questions: list[tuple]) -> list[str]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return f'"{text}"' if "," in text else text

    lines = [
        ",".join(map(format_csv_field, row)).replace("\r", "\n") for row in questions
    ]
    valid_fields = "2015-01-01T01:00:00Z,NA,50"
    return [
        QUESTION_HEADER,
        *"\n".join(lines).split("\n"),
        *(QUESTION_HEADER, "", "   ", "\t", "41,5", ",,,,,", f"42,5,{valid_fields}"),
        *(
            f",5,{valid_fields},no id",
            f"9,NA,{valid_fields},twice",
            f"9,NA,{valid_fields},twice",
            f"10,,{valid_fields},one, two",
        ),
        rf'43,5,{valid_fields},"\"quoted\", C:\temp\\x"',
        rf'44,5,{valid_fields},say "hi" \"',
        f"#45,5,{valid_fields}, x ",
    ]


def _make_tag_lines(tags: list[tuple]) -> list[str]:
    lines = [f"{id_},{tag or ''}" for id_, tag in tags]
    edge_cases = [
        "Id,Tag",
        "Id,Tag,",
        "",
        "  ",
        "\t",
        "8",
        ",sql",
        ",",
        '"8","a,b"',
        "8,sql,more",
        "8,NA",
    ]
    return ["Id,Tag", *lines, *edge_cases]


def _make_line_rows(lines: list[str]) -> list[tuple]:
    return [(i, f"export_{i // 200}.csv", line) for i, line in enumerate(lines)]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    def make_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(64)]

    hot_vector = make_vector()
    tail = make_vector()[1:]
    rows = [(make_vector(), rng.choice([0, 1, 2, None])) for _ in range(60)] + [
        (hot_vector, 3)
    ] * 30
    rows += [([1.0, *tail], 4), ([-1.0, *(-x for x in tail)], 4)]
    invalid_vectors = [None, [], tail, [0.0] * 64]
    invalid_vectors += [[x, *tail] for x in (None, float("nan"), float("inf"))]
    rows += [(vector, 5) for vector in invalid_vectors]
    rng.shuffle(rows)
    return [(i, *row) for i, row in enumerate(rows)]

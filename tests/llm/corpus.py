"""Small test corpora and helpers. All texts, URLs and credentials are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelstar.sources.scratch import materialize
from tests.support import in_order, run_sql

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
COLUMNS = {
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "labels": {"doc_id": _LONG, "quality": _INT},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT},
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
row key verdict score lang_pred held_out digest group fingerprint component_id findings spans parts
label tokens host path rule ids n_tokens count first kept license folder hash shard with.dot
""".split()


def generate_text(seed: int, num_words: int, alphabet: str = "aehinorst") -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


QUESTION = generate_text(1, 14)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !!!",
    "One",
    "one  TWO",
    "onetwo",
    "ÉCOLE école İstanbul ſ K\u00a0no\u2003break \x1c\x85",
    "🎬 映画 кино\0nul",
    f'token = "{"0f" * 20}" AKIA{"Q" * 16}\nReleased under the MIT License.',
    f"{generate_text(2, 30)} {QUESTION.upper()}, {generate_text(3, 30)}",
    "echo " * 3000,
    "x" * 30_000,
    generate_text(4, 60_000),
    *[generate_text(5, 80)] * 3,
    generate_text(5, 80).replace(" ", "  "),
]

EDGE_CASE_TABLES = {
    "documents": [
        *[
            (n, text, "en" if n % 5 else None, "web")
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[(-7, generate_text(6, 50), "en", None)] * 2,
        (-7, generate_text(7, 50), "en", "web"),
        (None, generate_text(8, 50), "en", "web"),
        (None, generate_text(5, 80), None, "web"),
        (None, None, None, None),
    ],
    "labels": [
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (11, 0),
        (13, 1),
        (-7, 1),
    ],
    "benchmark": [
        (10, QUESTION),
        (9, QUESTION),
        (9, "two"),
        (None, "echo"),
        (3, None),
        (4, "?"),
    ],
    "pages": [
        (1, None),
        (2, ""),
        (3, "no-scheme.example.com/en/"),
        (4, "HTTP://WWW.Example.COM/en/a?b#c"),
        (5, "http://a.example.com/en/"),
        (6, "http://a.example.com/EN/"),
        (7, "http://notexample.com/en/"),
        (8, "http://example.com"),
        (9, "x://net/es/?u=http://example.com/"),
        (10, "http://É.example.net#/fr/"),
        (11, "http://example.net:80/fr/\nmore"),
        (12, "http://example.org/" + "/".join(map(str, range(5000)))),
        *[(None, "://example.net/fr/")] * 2,
    ],
}


def write_corpus(
    data_dir: Path, extra_cols: Sequence[str] = (), **tables: Sequence[tuple]
) -> str:
    """Write the corpus as Parquet, adding string columns ``extra_cols``. Omitted tables are empty."""
    for table, columns in COLUMNS.items():
        extras = dict.fromkeys(extra_cols, "extra")
        rows = [
            dict(zip(columns, row, strict=True)) | extras
            for row in tables.get(table, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(extra_cols, _TEXT))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read a Parquet table as tuples, selecting only the columns listed in ``COLUMNS``."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(COLUMNS[table])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Materialize the texts as a multi-file DataFrame, with ``doc_id`` starting at 0."""
    return materialize(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    )


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the corpus tables and return the sorted rows."""
    return in_order(run_sql(data_dir, sql))

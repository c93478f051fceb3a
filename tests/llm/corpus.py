"""Small test corpora. All languages, texts and malformed rows are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka tor vin sk ul hej rak st om ys".split(),
    "south": "la mi do ña ci ue bo ez ra té".split(),
    "east": "жи ло на ст ве ку мо ра ды по".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(num_words: int, seed: int, lang: str = "north") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, blanks, unusual characters, very long text, and duplicate rows and ids."""
    passage = generate_text(70, 1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ÄB cd EF   ▁gh▁▁ \x00 😀  <s> </s> 123 "),
        (6, passage),
        (6, passage),
        (6, generate_text(60, 2)),
        (None, passage),
        (None, None),
        (7, f"{generate_text(5, 3)}\n{passage}\t\t{generate_text(5, 4)}"),
        (-8, generate_text(30_000, 5)),
        (9, "x" * 20_000),
        (2**63 - 1, "la " * 200),
        (10, "la " * 120),
    ]


def table(rows) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [
        (doc_id, text, *(rest or ["north"]), None, text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(table(rows)).coalesce(3)


def write_tables(output_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))

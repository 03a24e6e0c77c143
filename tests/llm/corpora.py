"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotflow.operators.frames import create_local_df
from slotflow.specs import load_specification

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "key",
    "band",
    "range",
    "digest",
    "node",
    "identity",
    "block",
    "copies",
    "epoch",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "7",
    "\0",
    "é" * 150,
    "\U0001f3be ball  \x1c\x85 <|endoftext|>",
)


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"x{generate_text(1, seed * 1000 + index)}"
    return " ".join(words)


def make_texts_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of document IDs and texts, plus the ``CONFLICTING_COLUMNS``."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_documents(source_dir: Path, rows: list[dict]) -> str:
    """Write the documents and ``CONFLICTING_COLUMNS`` to a directory and return its path. Omitted columns are null."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(rows), pa.string()))
    pq.write_table(table, source_dir / "documents.parquet")
    return str(source_dir)


def read_rows(source_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(source_dir: str, table_name: str, spec_name: str) -> pa.Table:
    """Run one of the package's SQL specifications in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.register(table_name, pq.read_table(f"{source_dir}/{table_name}.parquet"))
        return conn.sql(load_specification(spec_name)).to_arrow_table()

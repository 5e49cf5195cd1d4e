"""Builders for small test corpora. All texts are synthetic."""

import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import run_sql

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id row row_key count size first origin kept bucket line_nos added counts copies draw n_words"
    " removed_lines p_toxic locator digest source_key weight start action seed threshold _salt"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with generated words."""
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text((tag, position), 1) + "q"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_doc(
    doc_id: int | None, text: str | None, source: str | None = "web", **fields: object
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": n_chars,
    } | fields


def make_docs(texts: Iterable[str | None], start_id: int = 0) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


LONG_TEXT = "\n".join(generate_text(("long", line_no), 50) for line_no in range(4_000))
EDGE_CASE_ROWS = [
    make_doc(-1, None, None, lang=None),
    make_doc(-2, ""),
    make_doc(-3, " \t\r\n\x0b\x0c "),
    make_doc(None, generate_text("anonymous", 30)),
    make_doc(None, generate_text("another anonymous", 30), None),
    make_doc(-4, generate_text("repeated", 30)),
    make_doc(-4, generate_text("repeated", 30)),
    make_doc(-5, generate_text("one id", 30)),
    make_doc(-5, generate_text("two texts", 30)),
    make_doc(-6, "Ünïcödé İ 日本語 🙂 \x00 nul\x1f\x85"),
    make_doc(-7, LONG_TEXT),
    make_doc(2**62, "x" * 300_000, ""),
]


def make_documents_df(
    spark: SparkSession, rows: Sequence[dict], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    docs = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA))
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))
        if clashing
        else docs
    )


def write_documents(path: Path, rows: Sequence[dict], clashing: bool = False) -> None:
    table = pa.Table.from_pylist(list(rows), SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["own"] * len(rows), pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_data_folder(
    data_dir: Path, rows: Sequence[dict], labels: Sequence[dict] = ()
) -> str:
    """Write documents (with ``CONFLICTING_COLUMNS`` added) and labels to ``data_dir``."""
    write_documents(data_dir / "documents.parquet", rows, clashing=True)
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_document_rows(data_dir: Path) -> list[dict]:
    return pq.read_table(data_dir / "documents.parquet").to_pylist()


def run_sql_definition(data_dir: Path | str, name: str) -> pa.Table:
    """Run the named SQL definition on the documents in ``data_dir``."""
    return run_sql(
        str(data_dir),
        f"WITH documents AS (FROM '{data_dir}/documents.parquet') FROM {{{name}}}",
    )


def reference_connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    """Compute connected components with a naive union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: T) -> T:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}

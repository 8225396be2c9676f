"""Small test corpora. All texts, languages and addresses are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import to_arrow_table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
SYLLABLES = {
    "ka": "ka ki ku ta to ra ri na no mi sa shi".split(),
    "ol": "ol en ber gen dor wald heim ung sch ver".split(),
    "lu": "lu ça mé oui eau ron val ette ble qué".split(),
}
# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 !!! ...",
    "a\0b\x1c\x85\N{NO-BREAK SPACE}c\N{LINE SEPARATOR}",
    "İSTANBUL ΟΔΟΣ ß e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} it's WE'LL",
    "日本語のテキスト 🙂🙂 한국어",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "ab" * 30_000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def write_corpus(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = to_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_corpus_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()

"""Small test corpora. All words and languages are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ri".split(),
    "bb": "sch ung ein ver ber lich keit ö ü tz".split(),
    "cc": "ра но ст ов ли ка ни то пр ен".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "n_tokens score kept row words seed count secrets found component peers host".split()


def words(seed, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed, count: int = 80, lang: str = "aa") -> str:
    return " ".join(words(seed, count, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id, text, lang="aa", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def write_table(
    path: Path, rows: list[dict], schema: pa.Schema, extra_columns=CONFLICTING_COLUMNS
) -> str:
    """Write ``rows`` as three Parquet files, with extra columns to expose name collisions."""
    path.mkdir(parents=True)
    for part in range(3):
        table = pa.Table.from_pylist(rows[part::3], schema)
        for name in extra_columns:
            table = table.append_column(name, pa.repeat("theirs", len(table)))
        pq.write_table(table, path / f"{part}.parquet")
    return str(path)


LONG_TEXT = "\n".join(generate_text(line % 1500, 200) for line in range(1600))
EDGE_CASE_DOCUMENTS = [
    document(9001, None, None, None),
    document(9002, ""),
    document(9003, " \t\r\n\x0b\x0c"),
    document(None, generate_text("no id")),
    document(9004, generate_text("twice")),
    document(9004, generate_text("twice")),
    document(-5, "Ünïcode 語語 🙂 <|endoftext|> it's 1,000.\x00", None),
    document(9005, LONG_TEXT, source=None),
]

"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th he in er an re on ing ed ly st".split(),
    "de": "en ch ei sch ung ge be ü ä tz keit".split(),
    "es": "os as la ci ón que do ñ ra ue ado".split(),
}
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key key_hash size part offset rank total row position word words ids spans blob path unit "
    "draw place root host tokens score prediction header fingerprint x a.b"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "1234 !!! 5.6",
    "école ́a ÉCOLE İstanbul ΟΔΟΣ straße no break\x85next\x1cfile",
    "中文没有空格😀😀 𝔘𝔫𝔦 \x00 nul ﻿bom",
    "it's they'LL 'd <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n \nsame line\r\nother\n",
    "a" * 20_000,
)


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    """Generate random text from the language's syllables, with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def make_edge_case_rows() -> list[tuple]:
    """Build regular rows plus edge cases: unusual or long text, null or reused IDs, duplicates."""
    rows = [
        (n, generate_text(n, lang=lang), lang, f"s{n % 3}")
        for n, lang in enumerate([*SYLLABLES] * 4)
    ]
    rows += [(100 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200, generate_text(200, 30_000), "en", "s0"),
        (-(2**62), generate_text(201), "en", None),
    ]
    rows += [
        (None, generate_text(202), "en", "s1"),
        (None, generate_text(203), None, "s1"),
        (None,) * 4,
    ]
    return [
        *rows,
        (3, generate_text(204), "en", "s2"),
        rows[0],
        rows[0],
        (300, rows[1][1], "de", "s0"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; omitted values are null."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_COLUMNS})


def collect_sorted(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

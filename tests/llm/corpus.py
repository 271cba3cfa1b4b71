"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cobuy.llm.queries import WORD_TOKENIZER
from cobuy.llm.workers import get_vocabulary_path

SYLLABLES = {
    "aa": "th er on an re he in ed nd ing".split(),
    "bb": "sch ung keit ä ö ü tz ein ver ge".split(),
    "cc": "ción ñ ado os que ll rr ez mi ja".split(),
}

# (doc_id, text): nulls, blanks, duplicate rows and IDs, special characters and very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r "),
    (None, "a row without an id"),
    (903, "twice the same row"),
    (903, "twice the same row"),
    (903, "the same id with another text"),
    (904, 'It\'s ÅNGSTRÖM é ~ 漢字 😀 <|endoftext|> \x00 \x1c "." ▁ ΟΔΟΣ\x0bend'),
    (905, " ".join(f"w{i % 977}x{i % 13}" for i in range(9000))),
    (906, "z" * 5000),
]

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language, weighted towards short words."""
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3, 4, 5], [3, 2, 2, 2, 1], k=n_words)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a ``(doc_id, text[, lang])`` DataFrame with ``extra_cols``, in up to 3 partitions."""
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(3)
    return df.withColumns({name: lit("theirs") for name in extra_cols})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


def encode_text(
    text: str | None, eos_token_id: int, name: str = WORD_TOKENIZER
) -> list[int]:
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def compute_checksum(token_ids: Iterable[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))

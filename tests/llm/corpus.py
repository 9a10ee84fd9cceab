"""Small corpora. All their words, languages and broken texts are made up for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.session import create_small_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at".split(),
    "bb": "sch ein ung lich keit ü ö tz pf ge".split(),
    "cc": "ción ñ ado que ll rr ó í ez os".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  It's  they'RE 'll ''s\n\n don't  ",
    "a b　 c\u0085d \x1c e\x00f",
    "İstanbul ΟΔΟΣ é ß ǅ ½² 1234 中文 😀’",
    "before<|endoftext|> after <|startoftext|>",
    "a" * 3001,
    "no " * 200,
]
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id address sender content group item root rank count hash row carried piece length start ids shard term n_words "
    "n_tokens score kept keep held_out turn weight one _block col1 dotted.name"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables. Short words repeat frequently."""
    rng = random.Random(f"{lang}{seed}")
    lengths = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Pair each text with a document ID. The IDs are non-contiguous and include negative values."""
    return [(3 * index - 7, text) for index, text in enumerate(texts)]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_small_df(spark, rows, schema).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    )
    return df.repartition(3)

"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = (
    "an ber co de en fi go ha in jo ka le mo ne or pa qui re st th ul ve wa".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "salt shard slot score digest row id text_hash block kept reason ids start length label lines "
    "first content n_tokens chunk draw found unwanted site a.b"
).split()


def generate_text(seed, n_words):
    """Generate a text of synthetic words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  two  spaces,   three\tand a tab\r\nthen ends  ",
    "a" + " " * 70 + "b",
    "▁marked ▁▁ spaces▁",
    "Été À l'Œuvre: é J̌ ǅ İ ΟΔΟΣ ß ẞ ÿ ª µ × it's I'LL",
    "no break    em　wide \x1c\x1f \x85   ́accent",
    "日本語のテキスト 한국어 🙂👩‍👩‍👧 \U0010ffff � \x00 \x7f",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "12345 3.14 #$%&*|<> ...!? x_y-z",
    "same line\nsame line\n\n\n same line\nsame line\n \n ",
    "ab" * 20_000,
    generate_text("long", 30_000),
]
# The edge-case texts, plus a duplicate row, a duplicate ID, null IDs and extreme IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, generate_text("twice", 40))] * 2,
    (101, generate_text("first version", 40)),
    (101, generate_text("second version", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**63), generate_text("least", 40)),
    (2**63 - 2, generate_text("greatest", 40)),
]


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions, "doc_id")
        .select("*", *extra_columns)
    )


def read_table_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[*columns])
    return [*zip(*arrow_table.to_pydict().values())]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

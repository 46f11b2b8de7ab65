"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.small_tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "It's   WE'LL they'd 'tis\n\n  x ,y. 3.14, 2,000 a.b",
    "same line\nsame line\n \n \nsame line\r\nother\n",
    "ÉCOLE école ΟΔΟΣ İstanbul ǅ ß×÷ e\u0301 \u0301a no\u00a0break \u2003 wide\u3000 \x85 \x1c end ",
    "日本語のテキスト、句読点。 🙂🙂 👩\u200d💻 \x00 nul",
    "before<|endoftext|>after <|startoftext|> <|endoftext|>. <|ENDOFTEXT|> </w> <|end of|>",
    "#1 *2 $3 %4 &5 |6 <7> aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!! ......",
    "ha " * 120,
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row kept Text_Hash counts fences n_words base_failed fingerprint component_id node place tie cut ranges wanted
    seed length piece offset sequence_id partition start token_ids shard host wrapper digest size matches license
    quality_score features signals both _lane
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words and English stop words."""
    rng = random.Random(seed)
    words = []
    starts_sentence = True
    syllables = "ba ke li mo nu ra se ti vo wun ler dis".split()
    stop_words = "the of and to a in is that it".split()
    for _ in range(n_words):
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        ends_sentence = rng.random() < 0.1
        words.append((word.title() if starts_sentence else word) + "." * ends_sentence)
        starts_sentence = ends_sentence
    return " ".join(words)


def make_documents(spark, texts, ids=None, groups=None) -> DataFrame:
    """Build a documents DataFrame; ``groups`` holds the language and source of each text."""
    ids, groups = ids or range(len(texts)), groups or [("en", "web")] * len(texts)
    rows = [
        (i, text, *group, len(text or ""))
        for i, text, group in zip(ids, texts, groups, strict=True)
    ]
    return create_small_table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def crc32c_by_bits(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    component = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = start
                stack += neighbours[node]
    return component

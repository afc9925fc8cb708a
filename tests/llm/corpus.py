"""Small test corpora. All texts, including the credentials in them, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "spans",
    "text_hash",
    "document",
    "group",
    "size",
    "shard",
    "vector",
    "good",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "  leading and trailing  ",
    "É é naïve Ünïcode\u00a0joined \u3000wide 漢字かな 🙂 𓀀 \x00 \ufeff",
    "<s> marked </s> <unk> <0x41> <|endoftext|> text<|endoftext|>",
    "a space▁mark ▁▁ inside",
    "it's 3.14, isn't it?!\n\n  indented\n\tline\r\nend.",
    "a" * 1000,
    "ab" * 400,
    " " * 700 + "x",
    "=" * 999 + " -" * 200,
    "echo " * 80,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words in which repeated n-grams are unlikely."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "del",
        "en",
        "fi",
        "gor",
        "hu",
        "ing",
        "jo",
        "ka",
        "lu",
        "mé",
        "the",
        "tion",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholder words."""
    return " ".join(
        f"edit{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, using each list index as the ``doc_id``."""
    return spark.createDataFrame(
        pa.table(
            [pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "text"],
        )
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as two Parquet files, adding columns with conflicting names. Omitted tables are left empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for file_index in range(2):
            rows = tables.get(name, [])[file_index::2]
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            for column in CONFLICTING_COLUMN_NAMES:
                table = table.append_column(
                    column, pa.array([column] * len(rows), pa.string())
                )
            pq.write_table(
                table, data_dir / f"{name}.parquet" / f"{file_index}.parquet"
            )
    return str(data_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, and very short and very long texts."""
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    question = generate_text(3, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(100 + seed, 20 + 7 * seed) for seed in range(30)),
        *[original] * 25,
        original.upper().replace("É", "é").replace(" ", "\n"),
        *(
            replace_words(original, *range(5, 5 + 20 * edits, 20))
            for edits in range(1, 10, 2)
        ),
        f"{generate_text(4, 40_000)} {passage} {question}",
        f"{generate_text(5, 50)} {passage} {generate_text(6, 9)}",
        f"{generate_text(7, 30)} {question.replace(' ', ', ').title()} {generate_text(8, 30)} Short item!",
        f'{generate_text(9, 40)} 🙂 token = "{"0f" * 20}" at https://db.example.test {generate_text(10, 40)} AKIA{"X" * 16}',
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    dup_row = (900, generate_text(11, 60), "en", "web", 1)
    null_id_row = (None, generate_text(12, 60), None, None, None)
    rows += [
        dup_row,
        dup_row,
        (900, generate_text(13, 60), None, "web", None),
        null_id_row,
        null_id_row,
        (None, original, "en", None, 0),
    ]
    rows += [
        (None, None, None, None, None),
        (-(2**63), generate_text(14, 45), "en", "web", 0),
        (2**63 - 1, "one", "en", "web", 3),
    ]

    rng = random.Random(0)
    vectors = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(40)], 0) for vec_id in range(160)
    ]
    vectors += [(vec_id, vectors[50][1], None) for vec_id in range(195, 205)] + [
        vectors[100],
        (None, vectors[0][1], 0),
    ]
    vectors += [
        (250, None, 0),
        (300, [1.0, None], 0),
        (350, [float("nan")], 0),
        (351, [float("inf")] * 40, 0),
    ]
    vectors += [(400, [], 0), (450, [0.0] * 40, 0), (-50, [2.0, -2.0], 0)]
    high_quality_labels = [(doc_id, 1, 0) for doc_id in range(17, 47, 2)]
    return {
        "documents": rows,
        "benchmark": [
            (10, question),
            (9, question),
            (9, question),
            (2, "short ITEM"),
            (3, "One."),
            (4, None),
            (5, "?!"),
        ]
        + [(None, passage), (6, "echo " * 12), (7, generate_text(15, 40))],
        "labels": [
            *high_quality_labels,
            (16, 0, 0),
            (16, 1, 0),
            (None, 1, 0),
            (18, None, None),
        ],
        "embeddings": vectors,
    }

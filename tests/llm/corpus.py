"""Small corpus tables with a high proportion of edge cases. All texts, addresses and numbers are synthetic."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}
_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}

# Added to every table to test name collisions with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "ids decoded n_tokens fingerprint component_id key count least row digest words hash size Shard slot score "
    "lang_pred spans masked host path verdict features label probability vector rank start held_out a.b"
).split()

PASSAGE = "the quick brown fox jumps over the lazy dog while seven tired zebras watch"
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!!",
    "one",
    "Two WORDS",
    "two\twords ",
    "İstanbul ÉCOLE école Straße 東京 🏀🏀 é\x00 <|endoftext|> it's  we'll\n\n  end ",
    "a\N{NO-BREAK SPACE} b\N{IDEOGRAPHIC SPACE} \N{LINE SEPARATOR}\n c\x85  d\x1c e",
    f"Intro: {PASSAGE.upper()}! And again, {PASSAGE}.",
    "quick brown fox jumps over the lazy dog while",
    "a short, ITEM inside",
    "mail a.b@example.com_c@example.org or 10.0.0.256 10.0.0.1.2 4111 1111 1111 1111 +1 (415) 555-0100.",
    "x" * 20_000,
    " ".join(f"w{i % 7919}" for i in range(70_000)) + f" {PASSAGE} last@example.net",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, "en", 60)] * 6,
        *(generate_text(rng, "en", 30) for _ in range(20)),
    ]
    documents = [
        (7 * index - 20, text, rng.choice(["en", "en", None]), None, None)
        for index, text in enumerate(texts)
    ]
    documents += [
        (1000 + index, generate_text(rng, "fi", 40), "fi", "web", 0)
        for index in range(12)
    ]
    documents += [
        (None, generate_text(rng, "fi", 20), None, None, None),
        (None, None, None, None, None),
    ]
    documents += [(2**63 - 1, generate_text(rng, "en", 25), "en", "", -1)]
    documents += [documents[25], (1000, generate_text(rng, "en", 9), "en", "", 0)]
    rng.shuffle(documents)

    vectors = [
        (25 * index, [rng.choice([-0.5, -0.001, 0.0, 0.3]) for _ in range(20)])
        for index in range(-4, 30)
    ]
    edge_case_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [0.3],
        [2e5] * 20,
        vectors[0][1],
        vectors[0][1],
    ]
    vectors += [
        *(
            (1000 + 50 * index, vector)
            for index, vector in enumerate(edge_case_vectors)
        ),
        vectors[2],
        (None, [9.0]),
    ]

    benchmark_items = [
        (9, PASSAGE),
        (10, f"so {PASSAGE}"),
        (10, PASSAGE),
        (3, "Short item"),
    ]
    benchmark_items += [(4, None), (5, "..."), (None, "one")]
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org/",
            "http://example.org",
            "http://EXAMPLE.Org/es/?a=1",
        ),
        *(
            "x://a.example.org/en/12#/es/",
            "http://notexample.org/es/",
            "http://a.com?/de/",
            "http://a.com/DE/",
        ),
        *(
            "http://a.com/de/",
            "http://a.com/de/",
            "http://a.com:80/de/",
            "a://b.com/fr/\n://c.net/",
        ),
        *("http://Ä.net/🏀", "http://a.net/" + "x/" * 20_000),
    ]
    pages = [*enumerate(urls), (None, "http://a.org/"), (1, "")]
    return {
        "documents": documents,
        "benchmark": benchmark_items,
        "embeddings": vectors,
        "pages": pages,
    }


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    syllables = {"en": "th he er ing and sh ou wh", "fi": "kä ää lla ssa ko yy tö nen"}[
        lang
    ].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for extra_column in CONFLICTING_COLUMNS:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_texts(folder: str) -> list[tuple]:
    return read_rows(folder, "documents", "doc_id", "text")


def make_documents(spark, texts):
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_multiset(df, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

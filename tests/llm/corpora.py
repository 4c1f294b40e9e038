"""Small test corpora. All words and texts are synthetic, and some are intentionally malformed."""

import re
import string
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

SYLLABLES = {
    "north": "sk ald vor ung bjo rn eik hal gri mm ø stad fj".split(),
    "south": "la mi to ne ri co sa pe lu ña vi do qué".split(),
    "east": "жи ко ва ны ст про ль ще да ми".split(),
}

# Null, empty, blank, no letters, single word, unusual whitespace, and non-BMP characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "12 34 ... !!",
    "word",
    "a\u00a0b\u2003c\x00d\x1fe\r\nÉ é",
    "😀 𝒳 😀\n\n😀 𝒳 😀",
)


class TextGenerator:
    """Generates synthetic text with Zipf-like word frequencies, as in natural language."""

    def __init__(self, language: str = "north", seed: int = 0):
        vocab_rng = Random(language)
        self.random = Random(seed)
        self.vocabulary = [
            "".join(vocab_rng.choices(SYLLABLES[language], k=len(str(rank))))
            for rank in range(5000)
        ]
        self._frequencies = list(accumulate(1 / (rank + 3) for rank in range(5000)))

    def words(self, count: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._frequencies, k=count
        )

    def text(self, num_sentences: int = 10) -> str:
        sentences = (
            " ".join(self.words(self.random.randint(6, 14))).capitalize()
            for _ in range(num_sentences)
        )
        return "".join(
            sentence + self.random.choice([". ", ". ", ".\n"]) for sentence in sentences
        ).strip()

    def reword(self, text: str, num_replacements: int) -> str:
        """Replace ``num_replacements`` randomly chosen words with out-of-vocabulary tokens."""
        words = text.split()
        for i in self.random.sample(range(len(words)), num_replacements):
            words[i] = f"new{self.random.getrandbits(40)}"
        return " ".join(words)

    def junk(self) -> str:
        """Generate low-quality text: a navigation menu, symbol spam, all caps or repeated words."""
        words = self.words(self.random.randint(40, 120))
        return self.random.choice(
            [
                " | ".join(words),
                "### ".join(words),
                "!! ".join(words).upper(),
                " ".join(sorted(words[:3] * 30)),
            ]
        )


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def write_corpus(directory: Path, tables: Mapping[str, Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def make_edge_case_tables() -> dict[str, list]:
    """Build corpus tables that consist mostly of edge cases."""
    generator = TextGenerator()
    prose = generator.text(12)
    long_text = generator.text(3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose,
        prose.upper(),
        generator.reword(prose, 2),
        long_text,
        f"{long_text}\n{prose}",
    ]
    texts += [
        f"{prose}\n{prose}\nHome\na | b\nAll rights reserved.",
        "go " * 9,
        *(generator.junk() for _ in range(6)),
    ]
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "http://NET/",
        "x://a.net",
        "http://Example.NET/en/?q=/#/",
        "ftp://planet/",
    ]
    urls += [
        "http://a.example.com/de/\r\nx",
        "http://example.com:80/de/",
        "a?b=http://É.org/fr/",
        "http://ads.org/fr/",
    ]
    urls += ["http://spam.example/?b&a", "https://spam.example?a&b#c"]
    htmls = [
        None,
        "",
        "<p>é😀</p>",
        "<p>é😀</p>",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "\ufeff\x00",
        long_text,
    ]
    return {
        "documents": [
            (
                7 * i - 20,
                text,
                [None, "north", "south"][i % 3],
                [None, "", "a", "B", "é"][i % 5],
                None,
            )
            for i, text in enumerate(texts)
        ],
        "labels": [(-20, 1, 0), (-13, None, None), (78, 1, 0), (5000, 1, 1)],
        "benchmark": [
            (None, " ".join(prose.split()[:30])),
            (1, None),
            (2, ""),
            (3, "word"),
        ],
        "pages": [(i - 3, url, htmls[i % len(htmls)]) for i, url in enumerate(urls)],
    }

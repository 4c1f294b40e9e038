"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from either sampled excerpts or its most
frequent words. A text is assigned the language whose dictionary gives the smallest compressed size
(Benedetto, Caglioti and Loreto, "Language trees and zipping", 2002).
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from trunkline.llm.frames import (
    nested_literal,
    hash_sample_predicate,
    to_valid_utf8,
    limit_arrow_batch_size,
    with_text_metrics,
)
from trunkline.llm.words import iter_chunk_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Compress in independent chunks; otherwise a long text would act as its own dictionary.
_CHUNK_BYTES = 2048
# Zstandard stores a chunk uncompressed unless the savings are large enough. Padding with spaces forces
# compression, so even a single word can discriminate between dictionaries.
_PADDING = b" " * 48
_COMPRESSION_LEVEL = 6
# Oversample to make up for duplicates and texts without letters.
_OVERSAMPLING = 4
# Longer tokens (e.g. in scripts without spaces) are split into segments of this length for counting.
_WORD_CHARS = 64
# A word this many times as frequent in another language is treated as noise from quotes or mislabelled texts.
_FOREIGN_RATIO = 10
# Smoothing term added to that language's document count, so a label with only a few texts excludes few words.
_DOUBT_TEXTS = 100
# Pre-rank each language's words in this many hash buckets, so no task sorts an entire vocabulary.
_VOCABULARY_PARTITIONS = 128
_OUTPUT_TYPES = {"lang_pred": "string", "score": "double", "rejected": "boolean"}


def learn_dictionaries(
    docs: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 512,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build one dictionary per language from a bounded sample of labelled texts, most frequent language first.

    Each dictionary has up to ``excerpts`` distinct excerpts of ``excerpt_chars`` characters, with texts and
    offsets selected by hash. Texts are sampled before they are shuffled, so a dominant language causes no
    skew. Rows without a language label or a letter are ignored, and excerpts are deduplicated. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled, n_texts = _labelled_texts(docs, text_col, lang_col)
    start = 1 + pmod(
        xxhash64("text"), greatest(length("text") - excerpt_chars + 1, lit(1))
    )
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    samples = (
        labelled.filter(
            hash_sample_predicate("text", _OVERSAMPLING * excerpts / n_texts)
        )
        .select(
            "lang", substring("text", start.cast("int"), excerpt_chars).alias("excerpt")
        )
        .filter(col("excerpt").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= excerpts)
        .groupBy("lang")
        .agg(array_sort(collect_list("excerpt")).alias("sample"))
        .withColumn("n_texts", n_texts)
        .toArrow()
        .sort_by([("n_texts", "descending"), ("lang", "ascending")])
    )
    contents = (b"".join(_word_lists(sample.values)) for sample in samples["sample"])
    return dict(zip(samples["lang"].to_pylist(), contents, strict=True))


def learn_word_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 128 << 10,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build one dictionary per language from word counts over all labelled texts, most frequent language first.

    Each dictionary has up to ``dictionary_bytes`` of the language's top words by document frequency,
    excluding words that are far more frequent in another language. Texts are read in full and are not
    deduplicated. Only words and counts are shuffled. Rows without a language label or a letter are ignored.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled, n_texts = _labelled_texts(docs, text_col, lang_col)
    limit_arrow_batch_size(docs.sparkSession)
    word_segments = regexp_extract_all("word", lit(f".{{1,{_WORD_CHARS}}}"), 0)
    max_relative_freq = F.max(col("holders") / (n_texts + _DOUBT_TEXTS)).over(
        Window.partitionBy("word")
    )
    words = (
        labelled.filter(col("text").rlike(r"\p{L}"))
        .mapInArrow(_count_words, "lang string, word string, holders bigint")
        .withColumn(
            "word",
            explode(
                when(length("word") > _WORD_CHARS, word_segments).otherwise(
                    array("word")
                )
            ),
        )
        .groupBy("lang", "word")
        .agg(F.sum("holders").alias("holders"))
        .withColumn(
            "native", _FOREIGN_RATIO * col("holders") / n_texts > max_relative_freq
        )
        .filter("native")
    )
    for partition_keys in (
        ["lang", pmod(xxhash64("word"), lit(_VOCABULARY_PARTITIONS))],
        ["lang"],
    ):
        frequency_window = Window.partitionBy(*partition_keys).orderBy(
            desc("holders"), xxhash64("word"), "word"
        )
        words = words.withColumn(
            "filled", F.sum(octet_length("word") + 1).over(frequency_window)
        )
        words = words.filter(col("filled") <= dictionary_bytes)
    # Put the most frequent words last, where back-references are cheapest to encode.
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    contents = (
        words.groupBy("lang")
        .agg(array_join(sorted_words, " ").alias("content"))
        .withColumn("n_texts", n_texts)
    )
    rows = sorted(contents.collect(), key=lambda row: (-row.n_texts, row.lang))
    return {row.lang: f" {row.content}".encode() for row in rows}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add a document-level language prediction to each row, without a shuffle.

    ``lang_pred`` is the language with the smallest compressed size. ``score`` is the fraction of bytes
    (0 to 1) saved relative to the runner-up, or to using no dictionary if there is only one language. A text
    is ``rejected`` if this margin is below ``min_margin``. Ties have margin 0 and resolve to the language
    listed first in ``dictionaries``.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If ``dictionaries``
    is empty, all other texts are also labelled ``und`` but are not rejected. Duplicate rows get identical
    results. Other columns are preserved, including nulls, unless an output column overwrites them.
    Empty input produces empty output.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    return with_text_metrics(
        docs,
        text_col,
        _OUTPUT_TYPES,
        lambda texts: _classify(dictionaries_bc.value, min_margin, texts),
    )


def _labelled_texts(
    docs: DataFrame, text_col: str, lang_col: str
) -> tuple[DataFrame, Column]:
    """Return ``lang`` and ``text`` for labelled rows, and an expression that looks up each language's row count."""
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        to_valid_utf8(text_col).alias("text"),
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values; is it the language column?"
        )
    return labelled, nested_literal(counts, "map<string, bigint>")[col("lang")]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by language and word for each chunk of labelled texts."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            word_lists = pc.split_pattern(
                pa.array(_word_lists(batch["text"][chunk]), pa.string()), " "
            )
            langs = batch["lang"][chunk].take(word_lists.value_parent_indices())
            lang_words = pa.table({"lang": langs, "word": word_lists.flatten()})
            counts = lang_words.group_by(["lang", "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            counts = counts.filter(pc.not_equal(counts["word"], ""))
            yield from counts.rename_columns({"count_all": "holders"}).to_batches()


def _classify(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> dict:
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if not dictionaries:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "rejected": ~has_letter,
        }
    normalised_texts = _word_lists(texts)
    sizes = np.array(
        [
            _compressed_sizes(normalised_texts, content)
            for content in dictionaries.values()
        ]
    )
    runner_up = (
        np.sort(sizes, axis=0)[1]
        if len(sizes) > 1
        else _compressed_sizes(normalised_texts, b"")
    )
    margin = np.where(
        has_letter,
        np.maximum(runner_up - sizes.min(axis=0), 0) / np.maximum(runner_up, 1),
        0.0,
    )
    lang_indices = np.where(has_letter, sizes.argmin(axis=0), len(dictionaries))
    return {
        "lang_pred": pa.array([*dictionaries, UNDETERMINED]).take(lang_indices),
        "score": margin,
        "rejected": ~has_letter | (margin < min_margin),
    }


def _word_lists(texts: pa.Array) -> list[bytes]:
    """Return each text's distinct words in order. Digits, punctuation, case and repeats carry little language signal."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM ]+", " "
    )
    return [
        b" " + b" ".join(dict.fromkeys(text.split()))
        for text in normalised.cast(pa.binary()).to_pylist()
    ]


def _compressed_sizes(texts: list[bytes], dictionary_content: bytes) -> np.ndarray:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(dictionary_content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress

    def get_compressed_size(text: bytes) -> int:
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        return sum(len(compress(chunk + _PADDING)) for chunk in chunks)

    return np.fromiter(map(get_compressed_size, texts), np.int64, len(texts))

"""Mixing sources to target weights on a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled into a stream of words, which is cut into equal blocks. The slots of
the mix are given to the sources by van der Corput points, so that not just the whole mix but every
stretch of it has nearly the target proportions. A source's n-th slot receives its n-th block.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from trunkline.llm.frames import (
    ScratchStorage,
    prevent_inlining,
    text_hash,
    with_prefix_sum,
)
from trunkline.operators.joins import broadcast_if_small

_WORD_WITH_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_DOCUMENT_KEY_COLUMNS = ("doc_id", "source", "text_hash")


class MixPlan(NamedTuple):
    """A planned mix.

    - ``documents``: doc_id, source, text_hash and ``size``, the number of words;
    - ``sources``: source, weight, ``source_size`` and ``target``, in words;
    - ``pieces``: the mix itself. From word ``position`` on, ``slot`` holds ``taken`` words of a document,
      starting with its word ``first_word``, in the source's pass number ``epoch``. All count from 0.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """``source`` and ``weight``: the weights of ``cycle`` in turn, by code point order with null last."""
    place = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[place % len(cycle)])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the words of ``docs`` (doc_id, source, text).

    Sources share the budget by ``weights`` (source, weight). No target exceeds ``max_epochs`` times the
    source's size; the excess goes to the others by weight. Each source gives exactly its target, rounded
    to a word, so its last block may be short and its last document cut. The plan depends only on the
    rows and the seed, and ties in the shuffle are broken by id.

    Null is a source, and an id, like any other. A source without a positive weight gives nothing, and
    repeated weights add up. A null or empty text has size 0 and no pieces; a long one spans many slots.
    Rows equal in id, source and text are one document. Other columns are ignored. No rows give empty
    tables. No text is shuffled, and of n documents or slots no window sorts more than about √n.
    """
    scratch = ScratchStorage(docs.sparkSession, "mix")
    size = coalesce(
        regexp_count("text", lit(_WORD_WITH_WHITESPACE_PATTERN)), lit(0)
    ).cast("long")
    documents = scratch.keep(
        "documents",
        _with_document_key(docs)
        .select(*_DOCUMENT_KEY_COLUMNS, size.alias("size"))
        .distinct(),
    )
    sources = scratch.keep(
        "sources",
        _with_block_quotas(
            _compute_source_targets(documents, weights, budget_share, max_epochs),
            block_words,
        ),
    )
    streams = _shuffled_streams(documents, sources, seed)
    pieces = _split_into_blocks(streams, block_words).join(
        _schedule_blocks(sources, scratch), ["stream", "block"]
    )
    columns = [
        "slot",
        "position",
        *_DOCUMENT_KEY_COLUMNS,
        "epoch",
        "first_word",
        "taken",
    ]
    return MixPlan(
        documents,
        sources.select("source", "weight", "source_size", "target"),
        pieces.select(*columns),
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Every document with its source's size and target, and the words that the mix takes, repeats counted."""
    taken = (
        mix.documents.unionByName(
            mix.pieces.select(*_DOCUMENT_KEY_COLUMNS, "taken"), allowMissingColumns=True
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.max("size").alias("size"), coalesce(F.sum("taken"), lit(0)).alias("taken")
        )
    )
    return _join_sources(taken, mix.sources).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def with_piece_texts(mix: MixPlan, docs: DataFrame) -> DataFrame:
    """The pieces with their ``text``. A document is moved and split once, however many pieces it gives."""
    details = [name for name in mix.pieces.columns if name not in _DOCUMENT_KEY_COLUMNS]
    document = struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
    wanted = mix.pieces.groupBy(document).agg(
        collect_list(struct(*details)).alias("pieces")
    )
    texts = (
        _with_document_key(docs).select(document, "text").dropDuplicates(["document"])
    )
    words = prevent_inlining(
        regexp_extract_all("text", lit(_WORD_WITH_WHITESPACE_PATTERN), 0)
    )

    def with_text(piece: Column) -> Column:
        part = F.slice(
            "words", (piece["first_word"] + 1).cast("int"), piece["taken"].cast("int")
        )
        return piece.withField("text", array_join(part, ""))

    split = texts.join(wanted, "document").select(
        "document.*", "pieces", words.alias("words")
    )
    return split.select("doc_id", "source", inline(transform("pieces", with_text)))


def _with_document_key(docs: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    return docs.select(
        "doc_id", "source", text.alias("text"), text_hash(text).alias("text_hash")
    )


def _join_sources(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of the row's source, which may be null."""
    other = broadcast_if_small(sources.withColumnRenamed("source", "_source"))
    return rows.join(other, col("source").eqNullSafe(col("_source")), how).drop(
        "_source"
    )


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Share the budget by weight under the caps, without iterating. The windows see one row per source.

    Sources reach their caps in the order of cap per weight. Had exactly those before some source reached
    theirs, the rest would get ``level`` words per unit of weight. The true level is the highest of these.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    filling = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    so_far = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget_left = budget_share * F.sum("source_size").over(everything) - (
        F.sum(cap).over(so_far) - cap
    )
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(so_far) + weight
    levelled = _join_sources(sizes, weights, "left").withColumn(
        "level", budget_left / weight_left
    )
    return levelled.withColumn(
        "target",
        least(cap, coalesce(weight * F.max("level").over(everything), lit(0.0))),
    )


def _with_block_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's quota of words and of blocks, and where its share of all blocks begins."""
    in_order = Window.orderBy("source").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / block_words))
        .withColumn("stream", row_number().over(in_order))
        .withColumn("low", F.sum("blocks").over(in_order) - col("blocks"))
    )


def _schedule_blocks(sources: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """``slot``, the ``stream`` of the source that fills it, and its rank among that source's slots as ``block``.

    The first 2^k van der Corput points, scaled by 2^k, are the numbers below 2^k with their bits reversed.
    They hit every integer once, so a source whose interval is as long as its quota of blocks gets exactly
    that many slots. Intervals are found by an equi-join on a grid with about one cell per source.
    """
    n_sources, n_blocks = sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    bits = max(n_blocks - 1, 1).bit_length()
    cell_width = n_blocks // max(n_sources, 1) + 1
    reversed_bits = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    points = sources.sparkSession.range(1 << bits).selectExpr(
        "id AS draw", f"{reversed_bits} AS point"
    )
    cells = f"explode(sequence(low div {cell_width}, (low + blocks - 1) div {cell_width})) AS cell"
    intervals = broadcast_if_small(
        sources.filter("blocks > 0").selectExpr("stream", "low", "blocks", cells)
    )
    inside = expr(
        f"point div {cell_width} = cell AND point >= low AND point < low + blocks"
    )
    drawn = points.join(intervals, inside).select("draw", "stream")

    section = expr(f"draw div {1 << bits // 2}")
    slots = scratch.keep(
        "slots", with_prefix_sum(drawn, "slot", lit(1), [], section, ["draw"])
    )
    return with_prefix_sum(slots, "block", lit(1), ["stream"], section, ["draw"]).drop(
        "draw"
    )


def _shuffled_streams(documents: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """One row per document and epoch, with the ``start`` of its words in its source's stream."""
    used = sources.filter("quota > 0").select(
        "source", "stream", "source_size", "n_documents", "quota"
    )
    passes = _join_sources(documents.filter("size > 0"), used).withColumn(
        "epoch", explode(expr("sequence(0, (quota - 1) div source_size)"))
    )
    shuffled = passes.withColumn(
        "lot", xxhash64(lit(seed), "epoch", "text_hash", "doc_id")
    )
    section = floor((col("lot") / 2.0**64 + 0.5) * ceil(sqrt("n_documents")))
    order = ["lot", "doc_id", "text_hash"]
    placed = with_prefix_sum(
        shuffled, "start", col("size"), ["stream", "epoch"], section, order
    )
    return placed.withColumn("start", expr("start + epoch * source_size")).filter(
        "start < quota"
    )


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """One row for each part of a document that lies in one block of its stream."""
    end = "least(start + size, quota)"
    blocks = expr(f"sequence(start div {block_words}, ({end} - 1) div {block_words})")
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return streams.withColumn("block", explode(blocks)).withColumns(
        {
            "position": piece_start - block_start,
            "first_word": piece_start - col("start"),
            "taken": least(expr(end), block_start + block_words) - piece_start,
        }
    )

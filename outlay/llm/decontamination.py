"""Detect benchmark contamination in documents, using only Spark expressions.

Each document is scanned with sliding windows sized to the benchmark items. A window whose SimHash
is close to that of an item window yields a candidate passage, which is then scored against the
full item. Dense edits change every fingerprint, so candidates are also generated from shingle
overlap. That search finds every passage that meets the similarity threshold.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from outlay.llm.expressions import prevent_inlining, indices, let, text_or_empty
from outlay.llm.simhash import WINDOW_SIZES, block_keys, window_fingerprints
from outlay.llm.staging import materialize
from outlay.plans.joins import join_on, lookup

SHINGLE_WORDS = 3

# Half-size windows detect truncated or edited items. Smaller windows would match common phrases.
_MIN_EXCERPT_WORDS = 7

# Passages use a stride of about 1/8 of the item length, with padding to allow for inserted words.
_STEPS_PER_ITEM, _SPARE_STEPS = 8, 3


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    radius: int = 5,
    n_blocks: int = 3,
    min_item_words: int = 1,
    index_rows_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity)`` for each ``benchmark(item_id, text)`` match.

    Words are lowercased runs of letters and digits. Each item uses the largest window size of
    7, 15 or 31 words that fits, plus the next smaller size if it has at least 15 words. Every
    document window within Hamming distance ``radius`` of an item window is found.
    ``similarity`` is the weighted fraction of the item's 3-word shingles contained in the best
    item-sized passage; shingles shared by many items have lower weight. Any passage that meets
    ``min_similarity`` is found regardless of edits, even if none of its windows is within range.

    Documents are not shuffled. The window and shingle indexes are broadcast sequentially in
    shards of about ``index_rows_per_pass`` rows, with one scan of the documents per shard.

    Items with fewer than 7 words must match exactly and get similarity 1, even if the item is one
    common word. Items with no words or fewer than ``min_item_words`` are ignored. Null texts are
    treated as empty. Rows with the same id, including null, are reported as one document or item.
    """
    items = materialize(
        benchmark.select("item_id", prevent_inlining(_words()).alias("words"))
        .filter(F.size("words") >= max(min_item_words, 1))
        .withColumn("item", xxhash64("words"))
        .distinct()
    )
    unique_items = items.select("item", "words").distinct()
    documents = documents.select("doc_id", "text")
    is_short = F.size("words") < _MIN_EXCERPT_WORDS
    long_items = unique_items.filter(~is_short)
    weights = materialize(_shingle_weights(long_items))
    index = _shingle_index(long_items, weights, min_similarity).unionByName(
        _whole_item_index(unique_items.filter(is_short)), allowMissingColumns=True
    )
    hits = _find_shingle_hits(documents, materialize(index), index_rows_per_pass)
    is_exact = col("size") == col("n_words")

    candidates = _candidate_passages(
        documents, long_items, radius, n_blocks, index_rows_per_pass
    )
    matches = (
        _similarities(
            documents,
            candidates.union(_overlapping_passages(hits.filter(~is_exact))),
            weights,
        )
        .select("doc_id", "item", "similarity")
        .union(hits.filter(is_exact).select("doc_id", "item", lit(1.0)))
        .filter(col("similarity") >= min_similarity)
    )
    return (
        join_on(matches, items.select("item", "item_id"), ["item"])
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the documents in which :func:`benchmark_matches` finds a benchmark item."""
    contaminated_ids = (
        benchmark_matches(documents, benchmark, **kwargs).select("doc_id").distinct()
    )
    keyed_rows = documents.select(struct("*").alias("row"), "doc_id")
    return lookup(keyed_rows, contaminated_ids, ["doc_id"], "left_anti").select("row.*")


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    def build_shingles(tokens: Column) -> Column:
        return transform(
            indices(F.size(tokens) - SHINGLE_WORDS + 1),
            lambda i: array_join(F.slice(tokens, i + 1, SHINGLE_WORDS), " "),
        )

    return array_distinct(let(words, build_shingles))


def _candidate_passages(
    documents: DataFrame,
    items: DataFrame,
    radius: int,
    n_blocks: int,
    rows_per_pass: int,
) -> DataFrame:
    """Return ``(doc_id, item, start, length)`` word ranges with a near SimHash match to an item."""
    item_windows = window_fingerprints(items, col("words"), WINDOW_SIZES)
    n_words = col("at") + col("room")
    size = col("size")
    max_size = least(n_words, lit(WINDOW_SIZES[-1]))
    index = materialize(
        block_keys(item_windows, WINDOW_SIZES, n_blocks, radius // n_blocks)
        .filter(
            (max_size <= 2 * size)
            | ((max_size <= 4 * size + 2) & (size >= _MIN_EXCERPT_WORDS))
        )
        .select(
            "key",
            col("simhash").alias("item_simhash"),
            size.alias("item_size"),
            "item",
            col("at").alias("offset"),
            n_words.alias("n_words"),
        )
    )
    counts_by_size = dict(index.groupBy("item_size").count().collect())
    sizes = sorted(counts_by_size) or [_MIN_EXCERPT_WORDS]
    n_passes = max(1, ceil(sum(counts_by_size.values()) / rows_per_pass))

    probes = block_keys(
        window_fingerprints(documents, _words(), sizes), sizes, n_blocks
    )
    shard_id = pmod(xxhash64("item", "offset"), lit(n_passes))
    # Materialize each pass before starting the next, so only one shard is broadcast at a time.
    results = [
        materialize(
            _passages_within_radius(probes, index.filter(shard_id == i), radius)
        )
        for i in range(n_passes)
    ]
    return reduce(DataFrame.union, results)


def _passages_within_radius(
    probes: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Return passages around the ``probes`` within ``radius`` of a broadcastable ``index``."""
    distance = expr("bit_count(simhash ^ item_simhash)")
    hits = probes.join(broadcast(index), "key").filter(distance <= radius)
    # Round start offsets so windows from the same occurrence deduplicate, and pad for insertions.
    stride = _stride()
    item_start = col("at") - col("offset")
    start = greatest(item_start - pmod(item_start, stride) - stride, lit(0))
    return _passages_from_hits(hits, start)


def _stride() -> Column:
    return (col("n_words") / _STEPS_PER_ITEM).cast("int") + 1


def _passages_from_hits(hits: DataFrame, start: Column) -> DataFrame:
    length = col("n_words") + _SPARE_STEPS * _stride()
    return hits.select(
        "doc_id", "item", start.alias("start"), length.alias("length")
    ).distinct()


def _shingle_index(
    items: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Build the shingle index, with the matched weight ``needed`` to reach ``min_similarity``.

    An item's most frequent shingles would produce too many hits, so they are pruned and assumed
    to be present in every passage. They account for at most half of the required weight.
    """
    by_item = Window.partitionBy("item")
    threshold = floor(min_similarity * col("item_weight"))
    running_weight = F.sum("weight").over(
        by_item.orderBy("weight", F.length("shingle"), "shingle")
    )
    pruned_weight = F.sum(when(col("credited"), col("weight")).otherwise(0)).over(
        by_item
    )
    return (
        weights.withColumn("credited", 2 * running_weight <= threshold)
        .withColumn("needed", threshold - pruned_weight)
        .filter(~col("credited"))
        .select("item", "shingle", lit(SHINGLE_WORDS).alias("size"), "weight", "needed")
        .join(items.select("item", F.size("words").alias("n_words")), "item")
    )


def _whole_item_index(items: DataFrame) -> DataFrame:
    """Index each item as a single shingle of all its words, for exact matching."""
    size = F.size("words")
    shingle = array_join("words", " ")
    return items.select(
        "item", shingle.alias("shingle"), size.alias("size"), size.alias("n_words")
    )


def _find_shingle_hits(
    documents: DataFrame, index: DataFrame, rows_per_pass: int
) -> DataFrame:
    """Join ``index`` to document shingles, adding each hit's ``doc_id`` and word offset ``at``."""
    counts_by_size = dict(index.groupBy("size").count().collect())
    n_passes = max(1, ceil(sum(counts_by_size.values()) / rows_per_pass))

    def build_shingle(size: int) -> Column:
        words = [get("words", col("at") + i) for i in range(size)]
        return when(words[-1].isNotNull(), concat_ws(" ", *words))

    shingles = array(*map(build_shingle, sorted(counts_by_size) or [SHINGLE_WORDS]))
    probes = (
        documents.select("doc_id", prevent_inlining(_words()).alias("words"))
        .select("*", posexplode("words").alias("at", "word"))
        .select("doc_id", "at", explode(shingles).alias("shingle"))
    )
    shard_id = pmod(xxhash64("item", "shingle"), lit(n_passes))
    shards = (broadcast(index.filter(shard_id == i)) for i in range(n_passes))
    results = [
        materialize(probes.join(shard, "shingle").drop("shingle")) for shard in shards
    ]
    return reduce(DataFrame.union, results)


def _overlapping_passages(hits: DataFrame) -> DataFrame:
    """Return all passages around hits whose lookahead window reaches the ``needed`` hit weight."""
    lookahead = _STEPS_PER_ITEM + _SPARE_STEPS - 1
    window = (
        Window.partitionBy("doc_id", "item").orderBy("step").rangeBetween(0, lookahead)
    )
    first_steps = sequence(greatest(col("step") - lookahead, lit(0)), "step")
    dense_hits = (
        hits.withColumn("step", (col("at") / _stride()).cast("int"))
        .groupBy("doc_id", "item", "n_words", "needed", "step")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("held", F.sum("weight").over(window))
        .filter(col("held") >= col("needed"))
        .withColumn("first_step", explode(first_steps))
    )
    return _passages_from_hits(dense_hits, col("first_step") * _stride())


def _similarities(
    documents: DataFrame, passages: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute ``(doc_id, item, start, similarity)`` per passage by weighted shingle containment."""
    passages_by_doc = passages.groupBy("doc_id").agg(
        collect_set(struct("item", "start", "length")).alias("passages")
    )
    passage_shingles = (
        lookup(documents, passages_by_doc, ["doc_id"], "inner")
        .select("doc_id", "passages", prevent_inlining(_words()).alias("words"))
        .select("doc_id", inline(transform("passages", _with_shingles)))
        .select("doc_id", "item", "start", explode("shingles").alias("shingle"))
    )
    return (
        lookup(passage_shingles, weights, ["item", "shingle"], "inner")
        .distinct()
        .groupBy("doc_id", "item", "start")
        .agg((F.sum("weight") / F.max("item_weight")).alias("similarity"))
    )


def _with_shingles(passage: Column) -> Column:
    words = F.slice("words", passage["start"] + 1, passage["length"])
    return passage.withField("shingles", _shingles(words))


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Compute shingle IDF weights across items, as integer thousandths so that sums are exact."""
    shingles = items.select("item", explode(_shingles(col("words"))).alias("shingle"))
    idf = F.ceil(1000 * log1p(items.count() / count("*")))
    weights = shingles.groupBy("shingle").agg(idf.alias("weight"))
    weighted = join_on(shingles, weights, ["shingle"])
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("item_weight")), "item"
    )

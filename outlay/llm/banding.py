"""LSH banding: group documents whose MinHash signatures share a band.

Boilerplate found in many documents, such as a licence, dominates a few bands of each and puts
unrelated documents in the same buckets. Comparing those would take quadratic time, so signatures
in oversized buckets are split again into narrow bands. Near duplicates share dozens of narrow
bands. A document with fewer common bands than that therefore shares a rare band with each of its
near duplicates, so it can be matched in those buckets and removed from the oversized ones.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substring, xxhash64

from outlay.llm.minhash import (
    NARROW_BAND_LENGTH,
    SIGNATURE_BYTES,
    SIGNATURE_TYPE,
    MinHashScheme,
)
from outlay.llm.staging import materialize
from outlay.plans.joins import join_on, lookup

# Near duplicates share most of their bands. Hash sums identify buckets with the same document ids.
_BUCKET_SIGNATURE_AGGS = {
    "first": "min(doc_id)",
    "last": "max(doc_id)",
    "high_sum": "sum(shiftright(xxhash64(doc_id), 32))",
    "low_sum": "sum(hash(doc_id))",
    "size": "count(*)",
}


def candidate_groups(
    signatures_df: DataFrame, scheme: MinHashScheme, split_threshold: int
) -> DataFrame:
    """Return near-duplicate candidates as ``(group, doc_id)``, given ``(doc_id, signature)`` rows.

    Near duplicates share a group, subject to the scheme's false negative rate. A bucket larger than
    ``split_threshold`` keeps only documents that are roughly half or more boilerplate.
    """
    bands_df = _explode_bands(signatures_df, scheme.band_length)
    members_df = materialize(_bucket_members(bands_df, _colliding_buckets(bands_df)))
    oversized_df = members_df.filter(col("size") > split_threshold)
    if not oversized_df.isEmpty():
        small_df = members_df.filter(col("size") <= split_threshold)
        members_df = small_df.unionByName(
            _split_large_buckets(
                oversized_df, signatures_df, scheme, isqrt(split_threshold)
            )
        )
    return members_df.select("group", "doc_id")


def _split_large_buckets(
    oversized_df: DataFrame,
    signatures_df: DataFrame,
    scheme: MinHashScheme,
    max_rare_size: int,
) -> DataFrame:
    """Move documents with few common narrow bands into buckets of at most ``max_rare_size``."""
    affected_df = lookup(
        signatures_df, oversized_df.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    bands_df = _explode_bands(affected_df, NARROW_BAND_LENGTH)
    buckets_df = materialize(_colliding_buckets(bands_df))
    is_common = col("size") > max_rare_size
    boilerplate_docs_df = materialize(
        lookup(
            bands_df,
            buckets_df.filter(is_common).select("group"),
            ["group"],
            "left_semi",
        )
        .groupBy("doc_id")
        .count()
        .filter(col("count") >= scheme.narrow_bands_shared)
    )
    rare_members_df = materialize(
        _bucket_members(bands_df, buckets_df.filter(~is_common))
    )
    target_groups_df = join_on(
        rare_members_df, boilerplate_docs_df, ["doc_id"], "left_anti"
    ).select("group")
    return join_on(
        oversized_df, boilerplate_docs_df, ["doc_id"], "left_semi"
    ).unionByName(join_on(rare_members_df, target_groups_df, ["group"], "left_semi"))


def _explode_bands(signatures_df: DataFrame, band_length: int) -> DataFrame:
    """Return one ``(group, doc_id)`` row per band of ``band_length`` hashes."""
    band_bytes = band_length * SIGNATURE_TYPE.itemsize
    starts = sequence(lit(1), lit(SIGNATURE_BYTES - band_bytes + 1), lit(band_bytes))
    key = xxhash64("start", substring("signature", col("start"), band_bytes))
    return signatures_df.withColumn("start", explode(starts)).select(
        key.alias("group"), "doc_id"
    )


def _colliding_buckets(bands_df: DataFrame) -> DataFrame:
    """Return the membership signature of each bucket with more than one document."""
    aggs = [F.expr(expr).alias(name) for name, expr in _BUCKET_SIGNATURE_AGGS.items()]
    return bands_df.groupBy("group").agg(*aggs).filter("first != last")


def _bucket_members(bands_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Return ``(group, doc_id, size)`` rows, deduplicating buckets with the same documents."""
    distinct_df = buckets_df.groupBy(*_BUCKET_SIGNATURE_AGGS).agg(
        F.min("group").alias("group")
    )
    return lookup(
        bands_df, distinct_df.select("group", "size"), ["group"], "inner"
    ).distinct()

"""A naive Bayes classifier that stores its model as a DataFrame.

The strongest predictor of a line's label is its supplier, whose cardinality grows with the ledger.
MLlib's classifiers hold a dense matrix of labels by features in one process. This model stores
only the observed feature-label pairs, stays distributed, and is applied with a join.

Each line has *fields*, which are arrays of tokens. Ledgers repeat many phrases, so a frequent field
value is treated as one highly predictive feature. Any other value yields one feature per token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    to_json,
    unhex,
    when,
    xxhash64,
)

from outlay.functions.columns import ColumnOrName, column
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import broadcast_if_small, join_on, lookup
from outlay.plans.partitions import repartition_for_fanout
from outlay.plans.ranking import top
from outlay.plans.totals import with_global_aggregates

# Scores are summed as integer millionths so that near ties resolve deterministically.
_SCORE_UNIT = 1e-6


def categorical_feature(value: ColumnOrName) -> Column:
    """Wrap a categorical value in a single-element array."""
    return array(column(value))


def bag_of_words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of distinct words, ignoring case, order and digits."""
    words = regexp_extract_all(lower(column(text)), lit(r"\p{L}+"), 0)
    return sort_array(array_distinct(words))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model.

    ``weights`` has columns ``(clue, label, weight, log_prior)``, where ``clue`` is a feature hash.
    ``commonest`` is the majority class, used as the fallback prediction.
    """

    fields: Column
    stock_phrases: DataFrame
    weights: DataFrame
    commonest: str | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        *fields: Column,
        min_phrase_count: int = 5,
        min_kl_divergence: float = 0.1,
    ) -> "NaiveBayes":
        """Fit a model that predicts ``label_col`` from ``fields``, in one pass over ``train_df``.

        A multi-word value seen in at least ``min_phrase_count`` rows becomes a phrase feature.
        Features whose label distribution is under ``min_kl_divergence`` nats from the prior, such
        as "see remittance", are dropped: they barely affect scores and occur with every label.
        """
        all_fields = array(*fields).alias("fields")
        counts_df = materialize(
            _explode_fields(train_df.select(all_fields, col(label_col).alias("label")))
            .groupBy("field", "elements", "phrase", "label")
            .agg(count("*").alias("n"))
        )
        frequent_phrases_df = broadcast_if_small(
            _sum_counts_by(counts_df.filter(size("elements") > 1), "phrase")
            .filter(col("n") >= min_phrase_count)
            .select("phrase", lit(True).alias("as_phrase"))
        )
        # Also train on the individual words of frequent phrases, to generalize to unseen text.
        features_df = _explode_features(
            counts_df.withColumn("as_phrase", lit(False)).unionByName(
                join_on(counts_df, frequent_phrases_df, ["phrase"])
            )
        )
        label_counts_df = _sum_counts_by(counts_df.filter("field = 0"), "label")
        pair_counts_df = _sum_counts_by(features_df, "clue", "label")
        weights_df = broadcast_if_small(
            _compute_feature_weights(pair_counts_df, label_counts_df, min_kl_divergence)
        )
        majority = label_counts_df.orderBy(desc("n"), "label").first()
        return cls(
            all_fields,
            frequent_phrases_df,
            weights_df,
            majority.label if majority else None,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely label as ``output_col``. Rows with equal fields are scored once."""
        fields_hash = unhex(md5(to_json("fields")))
        keyed_df = materialize(
            df.select("*", self.fields).withColumn("case", fields_hash)
        )
        # Each input fans out to a row per candidate label; repartition to sum and rank them locally.
        fields_df = _explode_fields(
            repartition_for_fanout(keyed_df.select("case", "fields").distinct(), "case")
        )
        features_df = _explode_features(
            join_on(fields_df, self.stock_phrases, ["phrase"], "left")
        )
        contribution = floor(col("weight") * col("strength") / _SCORE_UNIT)
        scores_df = (
            join_on(features_df, self.weights, ["clue"])
            .groupBy("case", "label")
            .agg(
                (F.max("log_prior") + F.sum(contribution) * _SCORE_UNIT).alias("score")
            )
        )
        predictions_df = top(scores_df, [desc("score"), asc("label")], 1, per=["case"])
        return lookup(
            keyed_df.drop("fields"), predictions_df.select("case", "label"), ["case"]
        ).select(*df.columns, coalesce("label", lit(self.commonest)).alias(output_col))


def _sum_counts_by(counts_df: DataFrame, *keys: str) -> DataFrame:
    return counts_df.groupBy(*keys).agg(F.sum("n").alias("n"))


def _explode_fields(df: DataFrame) -> DataFrame:
    return (
        df.select("*", posexplode("fields").alias("field", "elements"))
        .drop("fields")
        .withColumn("phrase", xxhash64("field", "elements"))
    )


def _explode_features(fields_df: DataFrame) -> DataFrame:
    phrase = array(array_join("elements", " "))
    terms = when(col("as_phrase"), phrase).otherwise(col("elements"))
    # Words in the same text are correlated, so down-weight them to avoid overcounting evidence.
    return (
        fields_df.withColumn("strength", 1 / sqrt(greatest(size(terms), lit(1))))
        .withColumn("text", explode(terms))
        .filter("text != ''")
        .withColumn("clue", xxhash64("field", "text"))
    )


def _compute_feature_weights(
    pair_counts_df: DataFrame, label_counts_df: DataFrame, min_kl_divergence: float
) -> DataFrame:
    """Compute weights for informative features from the feature-label and label counts ``n``."""
    priors_df = with_global_aggregates(label_counts_df, total=F.sum("n")).selectExpr(
        "label", "n / total AS prior"
    )
    pair_counts_df = materialize(join_on(pair_counts_df, priors_df, ["label"]))
    n, prior = col("n"), col("prior")
    informative_df = (
        pair_counts_df.groupBy("clue")
        .agg(
            (F.sum(n * log(n / prior)) / F.sum(n) - log(F.sum(n))).alias("information")
        )
        .filter(col("information") >= min_kl_divergence)
    )
    # Smooth with one pseudo-count distributed according to the prior. Unseen pairs then have a
    # weight of exactly 0 and need not be stored.
    return join_on(pair_counts_df, informative_df, ["clue"], "semi").select(
        "clue", "label", log1p(n / prior).alias("weight"), log(prior).alias("log_prior")
    )

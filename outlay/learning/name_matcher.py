"""Supplier name matching, trained on manually reviewed name pairs.

A fixed edit distance threshold cannot distinguish a truncated name from a sister company. Instead,
a logistic regression learns from the review labels to weight several symmetric similarity features.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    exp,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    upper,
)

from outlay.functions.text import name_stem, trim_text
from outlay.plans.checkpoints import materialize

# Matches a legal suffix at the end of a company's name stem.
_LEGAL_FORM = r"(LTD|PLC|LLP)\z"


@dataclass(frozen=True)
class NameMatcher:
    """A fitted logistic regression: one weight per similarity feature, and the intercept."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, reviews_df: DataFrame) -> "NameMatcher":
        """Fit on ``(name_a, name_b, same_supplier)`` rows, ignoring unlabeled pairs."""
        labeled_df = _with_similarity_features(
            reviews_df.filter("same_supplier IS NOT NULL")
        )
        train_df = materialize(
            labeled_df.select(
                array_to_vector("likeness").alias("features"),
                col("same_supplier").cast("double").alias("label"),
            )
        )
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            # Fall back to a constant model if the training set is empty or has only one class.
            return cls((), 1.0 if max_label else -1.0)
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(train_df)
        return cls(tuple(map(float, model.coefficients)), float(model.intercept))

    def score(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``match_score``, from 0 to 1, and ``predicted_same`` to ``(name_a, name_b)``."""
        terms = [
            col("likeness")[index] * weight for index, weight in enumerate(self.weights)
        ]
        score = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return (
            _with_similarity_features(pairs_df)
            .select(*pairs_df.columns, score.alias("match_score"))
            .withColumn("predicted_same", col("match_score") >= 0.5)
        )


def _with_similarity_features(pairs_df: DataFrame) -> DataFrame:
    def parse_name(name_col: str) -> Column:
        text = upper(trim_text(coalesce(name_col, lit(""))))
        stem = name_stem(text)
        return struct(
            length(stem).alias("length"),
            stem.alias("stem"),
            regexp_replace(stem, _LEGAL_FORM, "").alias("core"),
            regexp_extract(stem, _LEGAL_FORM, 1).alias("form"),
            regexp_replace(stem, "[^0-9]+", "").alias("digits"),
            regexp_extract_all(text, lit(r"[\p{L}0-9]+"), 0).alias("words"),
        )

    def log_edit_distance(left: Column, right: Column) -> Column:
        return log1p(levenshtein(left, right))

    a, b = col("_a"), col("_b")
    min_length = least(a["length"], b["length"])
    union_size = size(array_union(a["words"], b["words"]))
    features = [
        log_edit_distance(a["stem"], b["stem"]),
        log_edit_distance(a["core"], b["core"]),
        # Compare equal-length prefixes so that a truncated name still matches the full name.
        log_edit_distance(F.left(a["stem"], min_length), F.left(b["stem"], min_length)),
        log1p(F.abs(a["length"] - b["length"])),
        log1p(min_length),
        size(array_intersect(a["words"], b["words"])) / greatest(union_size, lit(1)),
        a["digits"] != b["digits"],
        (a["form"] != b["form"]) & (a["form"] != "") & (b["form"] != ""),
        min_length == 0,
    ]
    return pairs_df.withColumns(
        {"_a": parse_name("name_a"), "_b": parse_name("name_b")}
    ).withColumn("likeness", array(*[feature.cast("double") for feature in features]))

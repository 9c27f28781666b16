"""Predict expense and supplier types, to impute missing labels and check newly assigned ones.

Both models train on labeled lines paid before a cutoff date and score all other lines. Lines on or
after the cutoff keep their actual label alongside the prediction, forming a held-out test set.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from outlay.functions.text import has_text, name_stem
from outlay.learning.naive_bayes import NaiveBayes, categorical_feature, bag_of_words
from outlay.plans.checkpoints import materialize
from outlay.schema import UNKNOWN_SUPPLIER_TYPE


def predict_expense_types(clean: DataFrame, train_before: date) -> DataFrame:
    """Add ``predicted_type``, the expense type predicted from the description and supplier."""
    fields = bag_of_words("description"), categorical_feature(name_stem("supplier"))
    return _fit_and_predict(
        clean, "expense_type", has_text("expense_type"), train_before, fields
    )


def predict_supplier_types(clean: DataFrame, train_before: date) -> DataFrame:
    """Add ``predicted_type``, a supplier type other than Unknown.

    A supplier absent from the training data is classified by the words in its name, such as TRUST
    or COUNCIL, its post code and the expense type.
    """
    fields = (
        categorical_feature(name_stem("supplier")),
        bag_of_words("supplier"),
        categorical_feature("supplier_post_code"),
        categorical_feature("expense_type"),
    )
    is_labeled = col("supplier_type") != UNKNOWN_SUPPLIER_TYPE
    return _fit_and_predict(clean, "supplier_type", is_labeled, train_before, fields)


def _fit_and_predict(
    clean: DataFrame,
    label_col: str,
    is_labeled: Column,
    train_before: date,
    fields: tuple[Column, ...],
) -> DataFrame:
    clean = materialize(clean)
    is_training_row = (is_labeled & (col("payment_date") < train_before)).eqNullSafe(
        True
    )
    model = NaiveBayes.fit(clean.filter(is_training_row), label_col, *fields)
    return model.predict(clean.filter(~is_training_row), "predicted_type")

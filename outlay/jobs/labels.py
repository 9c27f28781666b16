"""Publish the clean ledger with business-readable labels."""

from pyspark.sql import DataFrame

from outlay.operators.categories import map_labels, rejected_labels
from outlay.sources.store import Store

LABELLED = "labelled"
REJECTED_LABELS = "rejected_labels"


def publish_labelled(clean: DataFrame, labels: DataFrame, store: Store) -> None:
    """Overwrite the labelled rows and the conflicting mappings for their maintainer to resolve."""
    with store.replace() as change:
        change.write_all(
            {
                LABELLED: map_labels(clean, labels),
                REJECTED_LABELS: rejected_labels(labels),
            }
        )

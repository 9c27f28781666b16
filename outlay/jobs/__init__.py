"""Batch jobs. Each writes to a :class:`~outlay.sources.store.Store` and is safe to rerun."""

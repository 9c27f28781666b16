"""DataFrame transformations for profiling, cleaning, auditing and spend analysis.

Parameters named ``raw``, ``standardized`` or ``clean`` expect the ledger at that stage (see
:mod:`outlay.schema`). In every report, ``txns`` counts payment lines, and spend is the exact sum of
their amounts, including credits. A null supplier or category is treated as its own group.
"""

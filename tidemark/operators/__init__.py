"""DataFrame operators: parsing change rows, keyed state, enrichment, records, skew and chains.

- :mod:`tidemark.operators.parse`: typed user changes, recharge facts and provider rows.
- :mod:`tidemark.operators.state`: last-write-wins state per key (``max_by``), delete rules.
- :mod:`tidemark.operators.enrich`: as-of and latest enrichment, hit flags.
- :mod:`tidemark.operators.records`: published JSON records, envelopes, keyed upserts, compaction.
- :mod:`tidemark.operators.skew`: hot-key detection and ``seq``-range pieces.
- :mod:`tidemark.operators.versions`: valid-from/valid-to version chains.
- :mod:`tidemark.operators.graph`: following key-rename chains.
"""

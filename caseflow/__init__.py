"""caseflow: Spark jobs for public-health case reports and relief-supply movements.

Two feeds of JSON messages become five results: a national daily summary, province
snapshots, a national trend from nested daily histories, an imported-case ranking and
running stock balances per item. Each result is a DataFrame transform that runs in batch
or under Structured Streaming, with keyed, restart-safe upserts into result tables.
"""

__version__ = "0.1.0"

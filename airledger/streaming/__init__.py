"""Datasets that are updated incrementally as files arrive in a raw table.

Reports can arrive weeks late and must still be processed, which rules out watermarks, and without them
Spark's state store would grow without bound. State is kept in date-partitioned datasets instead. Each
micro-batch rewrites only the affected partitions, using idempotent, order-independent merges, so
replaying a micro-batch after a restart has no effect.
"""

"""Spark-native product-event analytics and data-quality monitoring.

The package turns an append-only product event log into a staged, deduplicated
layer, rebuilds daily KPI, funnel and defect tables from it, keeps a history of
health snapshots, and checks every layer against declarative data contracts,
in batch or with Structured Streaming.
"""

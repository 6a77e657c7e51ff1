"""The data products: staging, marts, quality tables, audits and dashboard datasets."""

"""Readers and writers of the billing export and the remediation tables."""

from spendlens.sources.billing import flatten_billing, read_billing, write_flat_billing
from spendlens.sources.tables import read_table, table_path

__all__ = ["flatten_billing", "read_billing", "read_table", "table_path", "write_flat_billing"]

"""Readers and writers: input tables, landed documents, bundles, reports, the store and databases."""

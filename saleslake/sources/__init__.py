"""Readers and writers for ERP extracts, lake tables, exports and intermediate results."""

"""Readers, exports and versioned publishing of tables."""

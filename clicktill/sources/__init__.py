"""Storage I/O: raw feeds, the table store, exports and scratch space."""

"""I/O for feed files, dated snapshots, catalog tables and scratch folders."""

"""Parse feed lines into typed records: validation, key normalisation and JSON profiling."""

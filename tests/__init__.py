"""Library tests. Sample tables are read from the directory in TEST_DATA_DIR."""

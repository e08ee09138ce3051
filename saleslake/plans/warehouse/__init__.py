"""The star schema: staging, history, dimensions, facts and their data tests."""

"""Analysis of request timings recorded by warehouse load tests."""

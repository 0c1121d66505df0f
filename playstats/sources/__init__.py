"""Data sources and sinks: datasets, topics, snapshot directories and warehouses."""

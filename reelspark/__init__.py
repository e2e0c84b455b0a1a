"""reelspark: Spark DataFrame operators and jobs for transcript and caption data.

The package is organised by what the code does:

- ``sources``   read and write files, Parquet folders, JDBC tables and number ranges
- ``functions`` Column expressions: tokenizers, regex helpers, seeded draws, time text
- ``operators`` DataFrame -> DataFrame building blocks (filters, maps, side inputs,
                aggregations, routing, windows, Python batch processing)
- ``plans``     the batch jobs over the caption and transcript tables
- ``streaming`` the same logic as Structured Streaming jobs
- ``session``   the shared working folder and settings sized to the input
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]

"""cairn: batch and streaming analytics jobs written as Spark DataFrame plans.

Subpackages:
    functions  column expressions (tokenising, URL hosts, string hashing, text decoding)
    sources    readers that turn raw files and tables into typed DataFrames
    sinks      writers for text, JSON-lines, CSV and key/value outputs
    operators  reusable DataFrame -> DataFrame operators (joins, aggregates, ranking)
    plans      whole jobs over a folder of tables, one function per report
    streaming  Structured Streaming versions of the jobs, restartable from checkpoints
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

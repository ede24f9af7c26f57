"""Structured Streaming jobs that ingest files from a landing directory.

Each job takes input, output and state paths. It processes the available files and returns, or polls for new ones
if `every_seconds` is set. Results are independent of micro-batch boundaries and restarts. The output and state
directories are coupled: neither may be reused without the other.

No job uses a watermark. Events can arrive weeks late, and a single bad timestamp (e.g. in 2037) would advance the
watermark and make all other events late.
"""

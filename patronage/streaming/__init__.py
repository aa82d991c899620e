"""Structured Streaming jobs over the point-of-sale feed and the workbook uploads.

Each job has the same signature as a batch job. It processes the data that has arrived since its last
run against the same ``target``, stops, and returns its output table. The result is independent of
arrival order, batch sizes and restarts.

No watermarks are used: late lines are always processed, and duplicates are detected however late they
arrive. State is therefore stored in RocksDB rather than on the heap, and each micro-batch accesses only
the keys it contains.
"""

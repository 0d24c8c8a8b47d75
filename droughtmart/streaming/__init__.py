"""Live tables, updated incrementally by Structured Streaming as feed files arrive.

Readings and notifications can arrive weeks late and must still be processed, so no stream can use a watermark. Status
tables have one row per station and keep their small per-station state in Spark's state store. Tables that grow over
time would need unbounded state, so each micro-batch is instead merged into the affected part of the target table.
This keeps history in Parquet rather than on the executors.
"""

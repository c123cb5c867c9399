"""Structured Streaming jobs.

Each job processes all available files in its input table, stops, and returns the table it
maintains. Rerunning it with the same ``output_dir`` resumes where it left off. No job sets a
watermark, because rows can arrive weeks late and none may be dropped.

Input is processed in micro-batches of ``batch_bytes``. Larger batches have less overhead, while smaller
ones need less reprocessing after a failure.
"""

"""Structured Streaming jobs that update tables incrementally as landing files arrive.

No job uses a watermark, so late data is never dropped. All state is stored under the output directory, in
the job's tables and streaming checkpoints. A job restarted with the same output directory processes only
new files.
"""

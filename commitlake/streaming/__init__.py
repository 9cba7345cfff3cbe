"""Structured Streaming jobs over delivered log lines.

Logs arrive as files of ``log_lines`` rows, each log whole within one file.
Every micro-batch is applied with ``foreachBatch``: the batch's logs are
parsed and merged into versioned tables keyed by the batch id, so a
replayed batch finds its own version and changes nothing, and a restart
resumes from the stream checkpoint.  There is no watermark: a log full of
years-old commits is applied like any other.
"""

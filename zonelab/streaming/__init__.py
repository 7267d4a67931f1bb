"""Streaming jobs that update results incrementally as trip files arrive.

Each call processes only the files not yet processed for the same ``output_dir`` and returns the
stored result, so jobs can run on a schedule. An interrupted job resumes from its checkpoint with
exactly-once semantics.

No stream uses a watermark, because late trips must always be counted. State holds one row per
aggregation key, such as a cell or a zone and hour, rather than one row per trip.
"""

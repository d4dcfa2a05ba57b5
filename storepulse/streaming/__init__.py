"""Structured Streaming jobs over the sale message bus and device exports.

Every query keeps a checkpoint beside the table it feeds, so a stop and
restart neither loses nor repeats input. ``run_available`` processes what is
there and stops (the batch-style schedule); ``processing_time`` keeps the
query running on a fixed interval.
"""

"""Structured Streaming jobs that incrementally update published tables as files arrive.

Sessions can be uploaded years late and fetches can arrive out of order, so no job uses a watermark
and late data is never dropped. Results are independent of arrival order, batch size and restarts.
Every job returns its running ``StreamingQuery``.
"""

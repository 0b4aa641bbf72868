"""livebeat: live-video audience analytics on Spark.

Player heartbeats written to web-server access logs become typed beacon
events, are located by an IPv4 range lookup, and roll up into ten-second and
hourly tables by broadcast, account, location and referring page. Reports on
plays, audience, peaks, viewing time, buffering and bitrate read those tables.
Batch jobs and Structured Streaming share the same DataFrame transformations.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""Structured Streaming versions of the jobs."""
from gaugeline.streaming.waiting import stream_hold_release, stream_live_config

__all__ = [ "stream_hold_release",
            "stream_live_config",
           ]

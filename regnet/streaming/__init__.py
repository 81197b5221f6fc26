"""Incremental on/off calling of regulon activity scores as new score files arrive."""

from regnet.streaming.activity_calls import (
    running_activity_share,
    start_activity_calls,
    stream_activity_calls,
)

__all__ = ["running_activity_share", "start_activity_calls", "stream_activity_calls"]

"""Structured Streaming jobs."""

from cabcast.streaming.hourly_demand import (
    current_hourly_demand, hourly_counts, run_hourly_demand_stream, start_hourly_demand_stream,
    streaming_hourly_zone_demand,
)

__all__ = ["current_hourly_demand", "hourly_counts", "run_hourly_demand_stream",
           "start_hourly_demand_stream", "streaming_hourly_zone_demand"]

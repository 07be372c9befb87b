"""Text sinks in the legacy layout of the rating and yearly-volume outputs."""

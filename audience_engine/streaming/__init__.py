"""Structured Streaming jobs over the ad log as it arrives."""

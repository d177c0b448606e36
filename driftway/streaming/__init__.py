"""Structured Streaming jobs: continuous staging, running profiles and count-triggered cycles."""

"""Structured Streaming jobs and utilities to run, replay and monitor them."""

"""Structured Streaming producers, consumers and live views."""

"""Delay models, arrival forecasts and flight path clusters."""

"""Native column expressions (no UDFs) for codes, timestamps, units, geometry and calendar attributes."""

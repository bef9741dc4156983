"""Enrichments and reports, implemented as pure DataFrame transformations of warehouse tables."""

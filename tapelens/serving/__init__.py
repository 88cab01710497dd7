"""Serving layer for APIs and dashboards: listings, health metrics and question answering."""

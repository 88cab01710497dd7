"""Cross-layer jobs: the Gold refresh and the pipelines from quotes to feed to reports."""

"""The Gold layer: clean bars, the volume baseline, both detectors and the anomaly feed."""

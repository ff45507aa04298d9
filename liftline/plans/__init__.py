"""Multi-stage pipelines that read sources and write output tables."""

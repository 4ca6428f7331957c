"""End-to-end jobs that read sources, call the PIM and persist state."""

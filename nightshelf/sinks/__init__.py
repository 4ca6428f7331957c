"""Sinks that write results to the PIM, a run's output folder and export files."""

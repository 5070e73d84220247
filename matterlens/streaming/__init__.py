"""Figures that are kept up to date while new rows arrive."""

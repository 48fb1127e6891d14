"""Composed jobs: standing data, meter areas, area reports and report runs."""

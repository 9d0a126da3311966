"""Composed jobs: Bronze to Silver to Gold, and download-and-refresh runs."""

"""The end-to-end pipeline, from input tables to the published report."""

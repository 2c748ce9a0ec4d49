"""Logical plans of the pipeline layers and the reports built on them."""

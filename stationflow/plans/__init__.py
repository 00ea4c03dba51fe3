"""Batch jobs: chains of operators that read inputs, write their outputs and return what they wrote."""

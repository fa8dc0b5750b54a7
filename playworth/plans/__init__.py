"""Rerunnable batch jobs that validate their inputs, run the operators and write the results."""

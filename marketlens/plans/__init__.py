"""Runnable jobs and multi-table plans built from the operators."""

"""Runnable jobs and multi-stage runs composed from the operators."""

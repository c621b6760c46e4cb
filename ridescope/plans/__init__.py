"""Runnable plans: reports over a folder of tables, and the jobs that write results."""

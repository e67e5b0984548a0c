"""Multi-step jobs that write tables: loads, reloads, refreshes and exports."""

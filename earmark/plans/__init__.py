"""End-to-end jobs that publish marts, merge change feeds into stored tables, and refresh the affected marts."""

"""End-to-end jobs that compose operators to turn campaign inputs into output tables and reports."""

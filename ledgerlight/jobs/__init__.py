"""End-to-end jobs that validate their input, write findings and record run metadata."""

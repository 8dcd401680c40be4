"""End-to-end batch jobs that read from and write to directories."""

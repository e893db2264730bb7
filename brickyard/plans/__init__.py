"""End-to-end jobs that plan crawls, publish and export tables, and resume and audit runs."""

"""Read raw JSON and write tables to shared storage."""

"""Table definitions and update logic shared by streaming and batch jobs."""

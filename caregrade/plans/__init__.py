"""The scoring plan and the batch jobs that run it."""

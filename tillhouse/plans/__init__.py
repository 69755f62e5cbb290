"""Load plans: batch jobs that clean, validate and publish data, each in a single commit."""

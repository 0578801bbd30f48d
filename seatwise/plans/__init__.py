"""Multi-stage jobs that read a snapshot, apply logs and publish reports."""

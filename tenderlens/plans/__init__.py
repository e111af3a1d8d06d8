"""Multi-step pipelines that write to storage and can be restarted after an interruption."""

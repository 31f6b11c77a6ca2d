"""Multi-step workflows that modify a warehouse. Each plan is safe to rerun after an interruption at any point."""

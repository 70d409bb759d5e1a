"""Load plans, the per-file loader, and the reports built on them."""

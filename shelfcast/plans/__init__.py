"""Stage jobs, the end-to-end refresh and per-query runners over a tables folder."""

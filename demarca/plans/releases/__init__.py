"""Release-level jobs: the end-to-end check and cross-release reports."""

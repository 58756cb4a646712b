"""Load jobs: source staging, target loading with key constraints, and extract import and export."""

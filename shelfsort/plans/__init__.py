"""End-to-end jobs: load, prepare, feature files, prediction, evaluation."""

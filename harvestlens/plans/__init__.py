"""End-to-end jobs. Each writes to named subdirectories of its output directory and overwrites them on rerun."""

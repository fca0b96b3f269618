"""The four scheduled reports, their previews and the full refresh pipeline."""

"""Business questions and batch pipelines as DataFrame-to-DataFrame functions."""

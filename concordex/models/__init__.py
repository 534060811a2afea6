"""Models trained on the corpus and on human verdicts. Each is saved for inference on new rows."""

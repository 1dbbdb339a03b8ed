"""Models trained on data lake contents, either supervised by steward labels or unsupervised."""

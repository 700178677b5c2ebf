"""MLlib pipelines for admission cost and readmission risk, their metrics and batch/stream scoring."""

"""Rankings, summaries and explanations of the scores."""

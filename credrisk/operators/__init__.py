"""DataFrame -> DataFrame operators of the credit-risk jobs."""

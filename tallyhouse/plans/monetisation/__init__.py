"""Online game monetisation analysis: payer share, item sales and activity by character race."""
